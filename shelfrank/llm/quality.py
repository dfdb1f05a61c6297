"""Text quality by compression against good and bad examples.

Two zstandard dictionaries are trained, one on texts marked good and one on texts marked
bad. A text compresses best with the dictionary it resembles, so the normalised
difference of its two compressed sizes says which side it is on. Texts that repeat
themselves compress well with either; the compression ratio and the length therefore
enter the calibration, a logistic fit on labelled texts that no dictionary saw. It turns
the sizes into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import HASH_RANGE, collect_texts, is_held_out, read_documents
from shelfrank.runtime import ship_by_value
from shelfrank.sources.tables import read_table

ship_by_value(__name__)

#: Bounds of the labelled sample: texts per label, their size, and the share that trains dictionaries.
TEXTS_PER_LABEL = 1_500
MAX_SAMPLE_BYTES = 65_536
DICTIONARY_SHARE = 0.5
DICTIONARY_BYTES = 110_000
LEVEL = 3
RIDGE = 1e-2
MIN_LENGTH_SPREAD = 0.1
GOOD_THRESHOLD = 0.3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # intercept first


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    dictionaries = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_AUTO) for d in (good, bad)]
    for dictionary in dictionaries:
        dictionary.precompute_compress(level=LEVEL)
    return [zstandard.ZstdCompressor(dict_data=d, write_content_size=False) for d in dictionaries]


def _features(compressors: list[zstandard.ZstdCompressor], texts: list[bytes]) -> np.ndarray:
    sizes = np.array([[len(t), *(len(c.compress(t)) for c in compressors)] for t in texts], float).reshape(-1, 3)
    length, good, bad = sizes.T
    return np.stack([(bad - good) / (bad + good), np.log((length + 1) / good), np.log1p(length)], 1)


def _train_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves when they are too few to train one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 4 + 1024), texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES]


def build_model(good_texts: list[str], bad_texts: list[str]) -> QualityModel | None:
    """Train on texts of both kinds; None when either is missing."""
    kinds = [[t.encode("utf-8", "replace") for t in texts if t] for texts in (good_texts, bad_texts)]
    if not all(kinds):
        return None
    # With one text of a kind, it has to serve for both steps.
    cuts = [max(1, int(len(texts) * DICTIONARY_SHARE)) for texts in kinds]
    good, bad = (_train_dictionary(texts[:cut]) for texts, cut in zip(kinds, cuts))
    rest = [texts[cut:] or texts for texts, cut in zip(kinds, cuts)]
    x = _features(_compressors(good, bad), rest[0] + rest[1])
    y = np.r_[np.ones(len(rest[0])), np.zeros(len(rest[1]))]
    # Examples of one length say nothing about the length of other texts.
    centre, scale = x.mean(0), np.maximum(x.std(0) + 1e-9, [0, 0, MIN_LENGTH_SPREAD])
    z = np.c_[np.ones(len(x)), (x - centre) / scale]
    weights = np.zeros(z.shape[1])
    penalty = RIDGE * len(x) / 100 * np.diag([0.0, 1, 1, 1]) + 1e-9 * np.eye(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curvature = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + penalty
        step = np.linalg.solve(curvature, z.T @ (y - p) - penalty @ weights)
        weights += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    return QualityModel(good, bad, centre, scale, weights)


def fit_quality(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, max_bytes: int = MAX_SAMPLE_BYTES
) -> QualityModel | None:
    """Fit on a bounded sample of the labelled documents; ``quality`` is 1 for good and 0 for bad.

    Ids are drawn from ``labels`` first. Only these few are sent to the documents, so no
    text is shuffled but those of the sample. Where all texts of a label are longer than
    ``max_bytes``, both labels are learned from the beginnings of texts.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["count"] for r in marks.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, min(1.0, 1.5 * texts_per_label / sizes[1])).otherwise(
        min(1.0, 1.5 * texts_per_label / sizes[0])
    )
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < share * HASH_RANGE)
    # Distinct ids, about three times ``texts_per_label`` at most.
    marked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = collect_texts(marked, "quality", texts_per_label, max_bytes)
    if not (sample.get(0) and sample.get(1)):
        # Four bytes hold any character.
        sample = collect_texts(marked.withColumn("text", F.substring("text", 1, max_bytes // 4)), "quality", texts_per_label, max_bytes)
    return build_model(sample.get(1, []), sample.get(0, []))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is good; null counts as empty.

    Without a model, for want of labels of both kinds, every score is 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def good_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = QualityModel(**shared.value)
        compressors = _compressors(known.good, known.bad)
        for texts in batches:
            x = _features(compressors, [t.as_py() or b"" for t in texts])
            logit = known.weights[0] + ((x - known.centre) / known.scale) @ known.weights[1:]
            yield pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    return docs.withColumn("score", good_probability(F.col("text").cast("binary")))


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that are not held out."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~is_held_out())
    model = fit_quality(docs, labels)
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_THRESHOLD).cast("int").alias("predicted")
    )
