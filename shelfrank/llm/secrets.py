"""Secret detection: known credential shapes plus a battery of randomness tests.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Keys
without a known shape are found by how they look. Every other long run of token
characters gets the narrowest encoding that holds it and takes three tests. Each gives
the chance that words and identifiers of the same length, written in that encoding, look
as random as the run does.

* Uniformity: a chi-squared statistic over the encoding's alphabet. Words repeat common
  letters, keys draw all characters evenly.
* Runs: how often small letters, capitals, digits and signs take turns. Words seldom change.
* Serial correlation of neighbouring characters. Kinds that stay together make it high in
  words; it is near zero in keys.

Fisher's method joins the three chances. Short runs carry less evidence than long ones, so
their chances stay higher. Some runs are no candidates at all: those that repeat few
characters or count upwards, and those that the common letters of words explain well.
Among the candidates of each text the Benjamini-Hochberg procedure bounds the share of
false discoveries.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import read_documents, start_lean
from shelfrank.runtime import ship_by_value

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "random")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
MIN_ASSIGNED_VALUE = 12

FALSE_DISCOVERY_RATE = 0.05
#: A run is no key if its likelihood as words, over that as a key, is above this.
MAX_WORD_LIKELIHOOD = 1e-3
MAX_SERIAL_CORRELATION_Z = 4.0
#: Longer runs are judged in pieces, as a key may follow padding or words.
PIECE_CHARS = 256
DIGITS, SMALL, CAPITALS, SIGNS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "+/-_"
#: From the narrowest to the widest.
ENCODINGS = (
    DIGITS + "abcdef", DIGITS + "ABCDEF", DIGITS + "abcdefABCDEF", CAPITALS + "234567", DIGITS + SMALL, DIGITS + CAPITALS,
    CAPITALS + SMALL + DIGITS, CAPITALS + SMALL + DIGITS + "+/", CAPITALS + SMALL + DIGITS + "-_",
)
#: How often each letter from a to z and each sign occurs in identifiers and prose, and what follows each kind of character.
LETTER_WEIGHTS = (75, 14, 31, 37, 145, 14, 17, 50, 69, 5, 6, 38, 20, 90, 65, 19, 5, 66, 61, 109, 30, 8, 10, 6, 12, 5)
SIGN_WEIGHTS = (2, 20, 20, 58)
NEXT_KIND = {  # digit, small letter, capital, sign
    DIGITS: (0.75, 0.12, 0.05, 0.08),
    SMALL: (0.02, 0.80, 0.06, 0.12),
    CAPITALS: (0.03, 0.32, 0.57, 0.08),
    SIGNS: (0.06, 0.76, 0.10, 0.08),
}


def _word_costs() -> dict[str, float]:
    """Logarithm of the chance that words continue with the second character of a pair after the first."""
    weights = {DIGITS: (1,) * 10, SMALL: LETTER_WEIGHTS, CAPITALS: LETTER_WEIGHTS, SIGNS: SIGN_WEIGHTS}
    within = {c: weight / sum(each) for kind, each in weights.items() for c, weight in zip(kind, each)}
    return {
        first + second: math.log(chance * within[second])
        for kind, chances in NEXT_KIND.items() for first in kind
        for following, chance in zip(NEXT_KIND, chances) for second in following
    }


WORD_COSTS = _word_costs()
WITHOUT_SIGNS = str.maketrans("", "", SIGNS)
KIND_OF = {c: kind for kind in NEXT_KIND for c in kind}
REPLACEMENT = "[SECRET]"


class TextLaw:
    """How words and identifiers behave when they are written in one encoding."""

    def __init__(self, alphabet: str):
        self.alphabet = alphabet
        kinds = [kind for kind in (DIGITS, SMALL, CAPITALS) if not set(kind).isdisjoint(alphabet)]
        # Signs are left out, so the chance of what follows them goes to the character before.
        follow = np.array([[a + NEXT_KIND[first][-1] * b for a, b in zip(NEXT_KIND[first], NEXT_KIND[SIGNS])] for first in kinds])
        follow = follow[:, [kind in kinds for kind in NEXT_KIND]]
        follow /= follow.sum(axis=1, keepdims=True)
        self.kinds = np.linalg.matrix_power(follow, 1_000)[0]
        weights = {DIGITS: (1,) * 10, SMALL: LETTER_WEIGHTS, CAPITALS: LETTER_WEIGHTS}
        within = np.array([[dict(zip(kind, weights[kind])).get(c, 0) for c in alphabet] for kind in kinds], dtype=float)
        within /= within.sum(axis=1, keepdims=True)
        chances, codes = self.kinds @ within, np.arange(len(alphabet))
        self.equal = {kind: ((row**2).sum(), (row**3).sum()) for kind, row in zip(kinds, within)}
        means, mean = within @ codes, chances @ codes
        self.serial = float((self.kinds * means) @ follow @ means - mean**2) / float(chances @ codes**2 - mean**2)
        self.follow = follow
        self.tails: dict[int, np.ndarray] = {}

    def runs(self, changes: int, n: int) -> float:
        """Chance of at least so many changes of kind within ``n`` characters."""
        if n not in self.tails:
            stay = np.diag(np.diag(self.follow))
            state = np.zeros((n, len(self.follow)))  # by number of changes and kind of the last character
            state[0] = self.kinds
            for _ in range(n - 1):
                moved = state @ (self.follow - stay)
                state = state @ stay
                state[1:] += moved[:-1]
            self.tails[n] = state.sum(axis=1)[::-1].cumsum()[::-1]
        return max(float(self.tails[n][changes]), 1e-300)

    def uniformity(self, chi_squared: float, plain: str) -> float:
        """Chance of so small a chi-squared statistic in words with as many characters of each kind.

        The statistic counts pairs of equal characters. Their number is close to a gamma
        variable, whose cube root is close to normal.
        """
        n, mean, spread = len(plain), 0.0, 0.0
        for kind, (pair, triple) in self.equal.items():
            m = sum(c in kind for c in plain)
            mean += m * (m - 1) / 2 * pair
            spread += m * (m - 1) / 2 * (pair - pair**2 + 2 * (m - 2) * (triple - pair**2))
        if mean == 0:
            return 1.0
        shape = mean**2 / spread
        observed = ((chi_squared + n) * n / len(self.alphabet) - n) / 2 + 0.5
        return _below(((observed / mean) ** (1 / 3) - 1 + 1 / (9 * shape)) * 3 * math.sqrt(shape))


def _below(z: float) -> float:
    return max(math.erfc(-z / math.sqrt(2)) / 2, 1e-300)


#: The encodings with signs only add separators to the widest of these.
LAWS = [TextLaw(alphabet) for alphabet in ENCODINGS if set(alphabet).isdisjoint(SIGNS)]


def word_likelihood(value: str) -> float:
    """How much likelier ``value`` is as words than as a key of the narrowest encoding that holds it, 1 at most."""
    size = next((len(alphabet) for alphabet in ENCODINGS if set(value) <= set(alphabet)), 0)
    if not size:
        return 1.0
    # The first character is left out on both sides. Every encoding is as likely as the others.
    as_words = sum(WORD_COSTS[a + b] for a, b in zip(value, value[1:]))
    as_key = -(len(value) - 1) * math.log(size) - math.log(len(ENCODINGS))
    return math.exp(max(min(as_words - as_key, 0.0), -690.0))


def text_chance(value: str) -> float:
    """Chance that words of the same length and encoding look as random as ``value`` does; 1 if it is no candidate."""
    value = value.rstrip("=")
    plain = value.translate(WITHOUT_SIGNS)
    n = len(plain)
    counts = {c: plain.count(c) for c in set(plain)}
    if len(counts) < 6 or sum(not counts.keys().isdisjoint(kind) for kind in (DIGITS, SMALL, CAPITALS)) < 2:
        return 1.0
    law = next(law for law in LAWS if counts.keys() <= set(law.alphabet))
    size = len(law.alphabet)
    codes = [law.alphabet.index(c) for c in plain]
    mean = sum(codes) / n
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / sum((c - mean) ** 2 for c in codes)
    chi_squared = size / n * sum(c * c for c in counts.values()) - n
    if abs(serial) * math.sqrt(n) > MAX_SERIAL_CORRELATION_Z or chi_squared > size - 1 + 5 * math.sqrt(2 * (size - 1)):
        return 1.0
    if word_likelihood(value) > MAX_WORD_LIKELIHOOD:
        return 1.0
    changes = sum(KIND_OF[a] != KIND_OF[b] for a, b in zip(plain, plain[1:]))
    chances = (
        law.uniformity(chi_squared, plain),
        law.runs(changes, n),
        _below((serial - law.serial) * math.sqrt(n)),
    )
    # Fisher's method: the upper tail of chi-squared with six degrees of freedom.
    half = -sum(map(math.log, chances))
    return math.exp(-half) * (1 + half + half * half / 2)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of a text in order; kinds index ``KINDS``."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    candidates = []
    for m in CANDIDATE.finditer(text):
        if not any(start < m.end() and m.start() < end for start, _, end in spans):
            pieces = -(-len(m[0]) // PIECE_CHARS)
            cuts = [m.start() + len(m[0]) * i // pieces for i in range(pieces + 1)]
            judged = [(text_chance(text[a:b]), a, b) for a, b in zip(cuts, cuts[1:])]
            candidates += [each for each in judged if each[0] < 1.0]
    candidates.sort()
    accepted = 0
    for i, (p, _, _) in enumerate(candidates, 1):
        if p <= FALSE_DISCOVERY_RATE * i / len(candidates):
            accepted = i
    joined: list[tuple[int, int, int]] = []
    for start, end in sorted((start, end) for _, start, end in candidates[:accepted]):
        if joined and joined[-1][2] == start:
            start = joined.pop()[0]
        joined.append((start, 3, end))
    return sorted(spans + joined)


def _described(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_spans`` and ``spans``.

    Spans read ``kind:start:end`` in code points, joined by commas in text order;
    ``base_spans`` leaves out the kind ``random``. A null text counts as empty. Other
    columns pass through; columns that already have these names are replaced.
    """
    fields = ["n_assign", "n_access", "n_hex", "n_random", "base_spans", "spans"]

    @F.arrow_udf("struct<n_assign: bigint, n_access: bigint, n_hex: bigint, n_random: bigint, base_spans: string, spans: string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = find_secrets(text.as_py() or "")
                kinds = [kind for _, kind, _ in spans]
                base = [s for s in spans if s[1] < 3]
                rows.append((*(kinds.count(k) for k in range(4)), _described(base), _described(spans)))
            columns = list(zip(*rows)) or [()] * len(fields)
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

    found = docs.withColumn("_found", scan("text"))
    return found.withColumns({name: F.col(f"_found.{name}") for name in fields}).drop("_found")


def redact_secrets(docs: DataFrame, replacement: str = REPLACEMENT) -> DataFrame:
    """Replace every secret in ``text``; overlapping spans become one replacement."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start_lean()
        for texts in batches:
            cleaned = []
            for text in texts.to_pylist():
                kept, done = [], 0
                for start, _, end in find_secrets(text or ""):
                    if start >= done:
                        kept += [text[done:start], replacement]
                    done = max(done, end)
                cleaned.append("".join([*kept, text[done:]]) if kept else text)
            yield pa.array(cleaned, pa.string())

    return docs.withColumn("text", redact("text"))


def find_document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of the pattern spans."""
    found = scan_secrets(read_documents(spark, base_dir, "doc_id", "text"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_random")
