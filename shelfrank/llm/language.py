"""Language identification by prediction by partial matching (PPM).

For every language a context tree over bytes is counted from a bounded sample of its
texts: how often each byte follows the last three, two, one or no bytes. A byte that a
context never saw is coded by an escape and then by the next shorter context. The
statistics are frozen after fitting, so the tree becomes one table of exact code
lengths, and a text's score in a language is the number of bits it would need there.
The language with the shortest code wins.

Scoring reads whole texts. Upper-case ASCII letters share the statistics of the
lower-case ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import is_held_out, read_documents, sample_texts, start_lean
from shelfrank.runtime import ship_by_value

ship_by_value(__name__)

TEXTS_PER_LANGUAGE = 500
MAX_SAMPLE_BYTES = 16_384
#: Contexts of three bytes that get statistics of their own; rarer ones use two bytes.
LONG_CONTEXTS = 8_000
CHUNK_BYTES = 1 << 20
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol, 0 for bytes the sample lacks
    size: int  # number of symbols
    context_rows: np.ndarray  # last three symbols -> row of the longest known context
    bits: np.ndarray  # (row * size + next symbol, language) -> code length


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-symbol probabilities of contexts, escaping to those of the shorter contexts."""
    total = counts.sum(1, keepdims=True)
    seen = counts > 0
    kinds = seen.sum(1, keepdims=True)
    unseen_mass = np.where(seen, 0, shorter).sum(1, keepdims=True)
    escapes = np.where(unseen_mass > 1e-12, kinds, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        blended = np.where(seen, counts / (total + escapes), escapes / (total + escapes) * shorter / unseen_mass)
    return np.where(total > 0, np.nan_to_num(blended, nan=1e-12, posinf=1e-12), shorter)


def build_model(samples: dict[str, list[str]], long_contexts: int = LONG_CONTEXTS) -> LanguageModel | None:
    """Count the context trees of each language's texts; None without any text."""
    texts = {lang: [t.encode("utf-8", "replace").lower() for t in ts if t] for lang, ts in samples.items()}
    texts = {lang: ts for lang, ts in texts.items() if ts}
    if not texts:
        return None
    present = np.unique(np.concatenate([np.unique(np.frombuffer(b"".join(ts), np.uint8)) for ts in texts.values()]))
    symbols = np.zeros(256, np.int32)
    symbols[present] = np.arange(1, len(present) + 1)
    for upper in range(65, 91):
        symbols[upper] = symbols[upper + 32]
    size = len(present) + 1

    grams = {}
    for lang, ts in texts.items():
        flat = np.concatenate([np.r_[0, 0, 0, symbols[np.frombuffer(t, np.uint8)]] for t in ts]).astype(np.int64)
        at = np.flatnonzero(np.concatenate([np.r_[0, 0, 0, np.ones(len(t), int)] for t in ts]))
        grams[lang] = (flat[at - 3], flat[at - 2], flat[at - 1], flat[at])

    pairs = np.unique(np.concatenate([b * size + c for _, b, c, _ in grams.values()]))
    triples, uses = np.unique(np.concatenate([(a * size + b) * size + c for a, b, c, _ in grams.values()]), return_counts=True)
    triples = np.sort(triples[np.argsort(-uses, kind="stable")[:long_contexts]])
    pair_rows = np.tile(np.arange(size), size)
    pair_rows[pairs] = size + np.arange(len(pairs))
    context_rows = np.tile(pair_rows, size)
    long_suffix = context_rows[triples] - size
    context_rows[triples] = size + len(pairs) + np.arange(len(triples))

    def counted(rows: np.ndarray, next_symbol: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(rows * size + next_symbol, minlength=n_rows * size).reshape(n_rows, size).astype(float)

    bits = np.empty(((size + len(pairs) + len(triples)) * size, len(grams)), np.float32)
    for column, (a, b, c, s) in enumerate(grams.values()):
        order0 = _blend(counted(np.zeros_like(s), s, 1), np.full((1, size), 1 / size))
        order1 = _blend(counted(c, s, size), np.repeat(order0, size, 0))
        order2 = _blend(counted(pair_rows[b * size + c] - size, s, len(pairs)), order1[pairs % size])
        code = (a * size + b) * size + c
        place = np.minimum(np.searchsorted(triples, code), len(triples) - 1)
        known = triples[place] == code
        order3 = _blend(counted(place[known], s[known], len(triples)), order2[long_suffix])
        bits[:, column] = -np.log2(np.maximum(np.concatenate([order1, order2, order3]), 1e-12)).ravel()
    return LanguageModel(list(grams), symbols, size, context_rows.astype(np.int32), bits)


def code_lengths(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits that each text needs in each language; texts are slices of ``data``."""
    total = np.zeros((len(starts), len(model.languages)))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK_BYTES)))
        for low in range(int(starts[first]), int(ends[last - 1]), CHUNK_BYTES):
            high = min(low + CHUNK_BYTES, int(ends[last - 1]))
            before = max(low - 3, int(starts[first]))
            s = np.r_[np.zeros(3 - (low - before), np.int32), model.symbols[data[before:high]]]
            context = [s[3 - back : len(s) - back].copy() for back in (3, 2, 1)]
            begins = starts[first:last]
            for back, previous in zip((3, 2, 1), context):
                for step in range(back):
                    at = begins + step - low
                    previous[at[(at >= 0) & (at < high - low) & (begins + step < ends[first:last])]] = 0
            row = model.context_rows[(context[0] * model.size + context[1]) * model.size + context[2]]
            cost = model.bits[row * model.size + s[3:]]
            inside = first + np.flatnonzero((ends[first:last] > low) & (begins < high) & (ends[first:last] > begins))
            total[inside] += np.add.reduceat(cost, np.maximum(starts[inside] - low, 0), axis=0, dtype=np.float64)
        first = last
    return total


def fit_languages(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, max_bytes: int = MAX_SAMPLE_BYTES
) -> LanguageModel | None:
    """Fit on at most ``texts_per_language`` texts, each within ``max_bytes``, per value of ``lang``."""
    return build_model(sample_texts(docs.select("lang", "text"), "lang", texts_per_language, max_bytes))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    ``score`` is the posterior probability of the predicted language under equal
    priors. Texts that are null or hold no letter get ``und`` and 0, as does every
    text when there is no model. Other columns pass through; columns that already
    have the two names are replaced.
    """
    found = "struct<lang_pred: string, score: double>"
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(found)
    def best_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start_lean()
        known = LanguageModel(**shared.value)
        names = pa.array(known.languages)
        for texts in batches:
            texts = texts.cast(pa.large_binary()).fill_null(b"")
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            length = code_lengths(known, data, bounds[:-1], bounds[1:])
            best = length.argmin(1)
            gap = np.minimum((length - length.min(1, keepdims=True)) * np.log(2), 700)
            score = 1 / np.exp(-gap).sum(1)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumn("_guess", best_language(F.col("text").cast("binary"))).withColumn("_lettered", lettered)
    return guess.withColumns(
        {
            "lang_pred": F.when(F.col("_lettered"), F.col("_guess.lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(F.col("_lettered"), F.col("_guess.score")).otherwise(0.0),
        }
    ).drop("_guess", "_lettered")


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from the others' labels."""
    docs = read_documents(spark, base_dir, "doc_id", "text", "lang")
    learned_from = docs.where(F.col("doc_id").isNotNull() & ~is_held_out())
    model = fit_languages(learned_from)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
