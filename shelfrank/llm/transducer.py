"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads characters and writes piece ids. Three parts are compiled from the
model: the normaliser (a leading space, spaces to markers), the pieces, and byte pieces
for characters that no piece covers. A fourth part weighs pairs of neighbouring pieces:
a pair costs nothing when merging its joined text would give back the same two pieces,
and infinitely much otherwise. Under these weights exactly one path through a text has a
finite cost, and it is the one that byte-pair merging takes. So the shortest path in
the tropical semiring needs one state per position: the piece that ends there.

Texts are composed with the transducer pre-token by pre-token; paths of short
pre-tokens are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import read_documents, start_lean
from shelfrank.llm.pretokens import LONGEST_REMEMBERED, MARKER, REMEMBERED, PieceModel, load_model, split_text
from shelfrank.runtime import ship_by_value

ship_by_value(__name__)
ship_by_value("shelfrank.llm.pretokens")

UNKNOWN_TEXT = " ⁇ "


class PieceTransducer:
    def __init__(self, model: PieceModel):
        normal = [i for i, kind in enumerate(model.kinds) if kind == "normal"]
        self.ids = {model.pieces[i]: i for i in normal}
        self.scores = {model.pieces[i]: model.scores[i] for i in normal}
        self.bytes = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == "byte"}
        self.longest = max(map(len, self.ids))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, bytes] = {}
        # Pieces that merging can never produce have no arc.
        self.arcs = {p for p in self.ids if self.merge(p) == [p]}
        self.left_edge: dict[str, list[tuple[str, float]]] = {}
        self.right_edge: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.arcs, key=len):
            self.compile_edges(piece)
        #: Length of the longest piece that starts with two given characters.
        self.reach: dict[str, int] = {}
        for piece in self.arcs:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 0))
        written = {i: p.replace(MARKER, " ").encode() for p, i in self.ids.items()}
        written |= {i: bytes([b]) for b, i in self.bytes.items()}
        silent = {"unknown": UNKNOWN_TEXT.encode(), "control": b""}
        self.output = [written[i] if i in written else silent[kind] for i, kind in enumerate(model.kinds)]

    @classmethod
    def from_tables(cls, tables: dict) -> PieceTransducer:
        """A transducer that shares the compiled tables of another one."""
        transducer = cls.__new__(cls)
        vars(transducer).update(tables, pairs={}, paths={})
        return transducer

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """Join the best-scored neighbours, leftmost first among equals, until ``stop`` parts or no pair is left."""
        parts = list(text)
        while len(parts) > stop:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compile_edges(self, piece: str) -> None:
        """Note the symbols that stand at either edge of a piece while it is merged.

        Each comes with the score of the merge that ends it; the piece itself never ends.
        """
        self.left_edge[piece] = self.right_edge[piece] = [(piece, -np.inf)]
        if len(piece) > 1:
            left, right = self.merge(piece, stop=2)
            for edge, half in ((self.left_edge, left), (self.right_edge, right)):
                inner = [(s, self.scores[piece] if s == half else until) for s, until in edge.get(half, [(half, 0)])]
                edge[piece] = edge[piece] + inner

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces may follow each other: no better merge joins their edges before they are whole."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = True
            for a, a_until in self.right_edge[left]:
                for b, b_until in self.left_edge[right]:
                    score = self.scores.get(a + b)
                    if score is not None and score > a_until and score >= b_until:
                        known = False
            self.pairs[left, right] = known
        return known

    def shortest_path(self, word: str) -> list[str]:
        """Pieces of a word; characters without a piece stand for themselves.

        Depth-first, longest arc first. A position has one finite path at most, so one
        that leads nowhere is not entered again.
        """
        path: list[str] = []
        dead: set[int] = set()
        at, size = 0, len(word)
        end = min(size, self.reach.get(word[:2], 1))
        while at < size:
            while end > at:
                piece = word[at:end]
                if piece in self.arcs:
                    if end not in dead and (not path or path[-1] not in self.arcs or self.fits(path[-1], piece)):
                        break
                elif end == at + 1:
                    break
                end -= 1
            if end > at:
                path.append(piece)
                at = end
                end = min(size, at + self.reach.get(word[at : at + 2], 1))
            else:
                dead.add(at)
                end = at - 1
                at -= len(path.pop())
        return path

    def encode_pre_token(self, pre_token: str) -> bytes:
        """Ids of a pre-token as packed 32-bit numbers."""
        spaces = len(pre_token) - len(pre_token.lstrip(" "))
        word = pre_token[spaces:]
        path = self.shortest_path(MARKER + word if spaces and word else word)
        if spaces > 1 or not word:
            # Runs of markers tie in score and merge after everything else.
            alone = path[:1] == [MARKER] or not word
            path = self.merge_markers(spaces if alone else spaces - 1) + path[bool(word) and alone :]
        ids = []
        for piece in path:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def merge_markers(self, count: int) -> list[str]:
        longest = MARKER * self.longest
        whole, rest = divmod(count, self.longest)
        return [longest] * whole + self.merge(MARKER * rest) if longest in self.ids else self.merge(MARKER * count)

    def encode(self, text: str) -> np.ndarray:
        pre_tokens = split_text(text)
        found = list(map(self.paths.get, pre_tokens))
        if None in found:
            if len(self.paths) >= REMEMBERED:
                self.paths.clear()
            fresh = {t: self.encode_pre_token(t) for t, path in zip(pre_tokens, found) if path is None}
            self.paths.update((t, path) for t, path in fresh.items() if len(t) <= LONGEST_REMEMBERED)
            found = [fresh[t] if path is None else path for t, path in zip(pre_tokens, found)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the leading space; broken UTF-8 becomes U+FFFD."""
        joined = b"".join(map(self.output.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` and ``round_trips``, whether decoding them gives the text back.

    A null text has no tokens and counts as empty. Only texts that hold the marker
    U+2581 itself do not round-trip: they come back with spaces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(PieceTransducer(model)))

    @F.arrow_udf("struct<token_ids: array<int>, round_trips: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start_lean()
        transducer = PieceTransducer.from_tables(shared.value)
        for texts in batches:
            ids, exact = [], []
            for text in texts:
                text = text.as_py() or ""
                ids.append(transducer.encode(text))
                exact.append(transducer.decode(ids[-1]) == text)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.StructArray.from_arrays([tokens, pa.array(exact, pa.bool_())], ["token_ids", "round_trips"])

    encoded = docs.withColumn("_encoded", encode("text"))
    return encoded.withColumns({n: F.col(f"_encoded.{n}") for n in ("token_ids", "round_trips")}).drop("_encoded")


def decode_tokens(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(PieceTransducer(model)))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer.from_tables(shared.value)
        for sequences in batches:
            texts = [None if ids.as_py() is None else transducer.decode(np.array(ids.as_py(), np.int32)) for ids in sequences]
            yield pa.array(texts, pa.string())

    return encoded.withColumn("text", decode("token_ids"))


def encode_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    encoded = encode_texts(read_documents(spark, base_dir, "doc_id", "text"), load_model(model_path))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trips")
