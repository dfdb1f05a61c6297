"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are quantised to whole numbers and dealt into parts. Within a part, vectors with
similar signs lie side by side and form blocks; a block keeps the largest and smallest
value of every dimension. For a query, the best product that any vector of a block could
reach is a sum over these extremes. Blocks are scored in the order of that bound, through
the values stored with them, until the bound falls below the k-th best score so far: no
later block can hold a better vector.

Queries meet every part; each part returns at most k rows per query, and a window merges
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.runtime import ship_by_value
from shelfrank.sources.tables import read_table

ship_by_value(__name__)

QUERY_STEP = 50
TOP_K = 5
QUANTISATION = 256
#: Values of the vectors that one task holds. Every query is sent to every part, so parts are as large as memory allows.
PART_VALUES = 1 << 23
#: Smaller parts are made only while there are tasks to spare.
LEAST_PART_VECTORS = 8_192
BLOCK_VECTORS = 64
#: Sums below this are exact in double precision.
EXACT = 2.0**53


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``codes``, each component times 256 rounded down, without unusable vectors.

    Rows without an id and vectors that are null or hold a null, NaN or infinite
    component are left out; exact repeats of a row count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(F.lit(QUANTISATION) * x.cast("double")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", codes.alias("codes")).distinct()


class BlockIndex:
    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        signs = (codes[:, :16] > 0) @ (1 << np.arange(min(16, codes.shape[1]))[::-1])
        order = np.lexsort((ids, signs))
        self.ids, self.codes = ids[order], codes[order]
        self.starts = np.arange(0, len(ids), BLOCK_VECTORS)
        self.highest = np.maximum.reduceat(self.codes, self.starts)
        self.lowest = np.minimum.reduceat(self.codes, self.starts)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors other than the query's own, ties to smaller ids."""
        bounds = self.highest @ np.maximum(query, 0) + self.lowest @ np.minimum(query, 0)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.codes.dtype)
        for block in np.argsort(-bounds, kind="stable"):
            if len(ids) == k and bounds[block] < scores[-1]:
                break
            rows = slice(self.starts[block], self.starts[block] + BLOCK_VECTORS)
            other = self.ids[rows] != query_id
            ids = np.r_[ids, self.ids[rows][other]]
            scores = np.r_[scores, (self.codes[rows] @ query)[other]]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP_K, part_values: int = PART_VALUES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best inner products of every query row.

    Vectors meet only vectors of the same length.
    """
    codes = quantised(vectors)
    n_vectors, n_values = codes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("codes")), F.lit(0))).first()
    spare = min(-(-n_vectors // LEAST_PART_VECTORS), vectors.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, -(-n_values // part_values), spare)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    stored = codes.select(part, F.lit(False).alias("query"), "vec_id", "codes")
    asked = codes.where(is_query).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("query"), "vec_id", "codes"
    )
    rows = stored.unionByName(asked).withColumn("length", F.size("codes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("part", "length", "query")], 1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)] if len(keys) else []
            for low, high in zip(cuts[:-1], cuts[1:]):
                part_id, length, asks = keys[low].tolist()
                if (part_id, length) != place:
                    place, held, index = (part_id, length), [], None
                ids = batch["vec_id"].slice(low, high - low).to_numpy()
                values = batch["codes"].slice(low, high - low).flatten().to_numpy().reshape(len(ids), length)
                if not asks:
                    held.append((ids, values))
                    continue
                if not held or not length:
                    continue
                if index is None:
                    stored_ids, stored_codes = (np.concatenate(x) for x in zip(*held))
                    largest = float(np.abs(stored_codes.astype(float)).max())
                    index = BlockIndex(stored_ids, stored_codes)
                    quick = BlockIndex(stored_ids, stored_codes.astype(float))
                found = []
                for query_id, query in zip(ids.tolist(), values):
                    exact = largest * float(np.abs(query.astype(float)).sum()) < EXACT
                    near, scores = quick.search(query_id, query.astype(float), k) if exact else index.search(query_id, query, k)
                    found.append((np.full(len(near), query_id), near, scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    keys = ["part", "length", "query"]
    found = rows.repartition("part", "length").sortWithinPartitions(*keys).mapInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
