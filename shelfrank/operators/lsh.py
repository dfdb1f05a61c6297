"""Random-hyperplane (sign) index and approximate neighbour search as Spark jobs.

Index
    Table ``t`` has ``n_bits`` Gaussian hyperplanes through the origin drawn from a
    generator seeded by ``seed``. A vector's bucket in table ``t`` is the number whose
    bit ``j`` is 1 when its inner product with plane ``j`` is non-negative, so
    vectors at angle ``a`` share a bucket with probability ``(1 - a/pi)^n_bits``.
    The index is rows ``(table_no, bucket, id)``, computed per Arrow batch.

Full lists (``ann_top_k``)
    Items lie in the buckets of one table, and queries visit several buckets, nearest
    first, so a pair meets at most once. Queries of the same bucket visit the same
    others: those reached by flipping the planes that the queries lie closest to. How
    many buckets to visit is measured, not guessed: the exact neighbours of a few
    sampled queries show how far the lists reach. The visited items stream past their
    queries in one task, which keeps a running top k, so no candidate becomes a row
    and no merge follows.
    Items that fit a broadcast are not shuffled: each task gets them once.

Capped lists (``capped_search``)
    A query's candidates are the ``search_k`` items that share its bucket in the most
    tables, ties to the smaller id. This is the setting of index-size studies. Every task
    gets the index once and counts in memory, so that no candidate becomes a row.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot
from shelfrank.operators import topk
from shelfrank.operators.topk import QUERY_CHUNK, SCORE_CELLS, ItemMatrix, exact_top_k, named_in_lists, pair_stats, rank_candidates, vector_stats
from shelfrank.runtime import ship_by_value

ship_by_value(__name__)

INDEX_SCHEMA = "table_no INT, bucket BIGINT, id BIGINT"
# Queries that one task scores together, at least and at most; fuller buckets are split. Every
# block reads the items that it visits, so large tables need large blocks.
QUERY_BLOCK = 512
LARGE_QUERY_BLOCK = 32_768
TASK_ROWS = 2_000_000
MAX_PROBE_BITS = 16
# Share of the exact neighbours that the visited buckets must hold, and the queries it is measured on.
TARGET_RECALL = 0.88
SAMPLED_QUERIES = 200
# Item buckets and vectors that a task of a capped search may hold.
INDEX_LIMIT_BYTES = 256 * 1024 * 1024
CAPPED_SCHEMA = "q BIGINT, rank INT, i BIGINT, score DOUBLE, n_candidates BIGINT"


def planes(seed: int, n_tables: int, n_bits: int, dim: int) -> np.ndarray:
    """The hyperplanes, shape (n_tables, n_bits, dim); the same arguments give the same planes."""
    return np.random.default_rng(seed).standard_normal((n_tables, n_bits, dim))


# Expected candidates per query, as a multiple of k, that kept mean recall@k well above 0.8 in trials on factor tables.
SPREAD = 12.0


def choose_bits(n_items: int, k: int, n_tables: int, spread: float = SPREAD) -> int:
    """Bits per table so that a query meets about ``spread * k`` items over all tables."""
    if n_items <= 0:
        return 1
    target = n_tables * n_items / max(1.0, spread * k)
    return int(min(20, max(1, math.floor(math.log2(max(target, 2.0))))))


def _bucketer(seed: int, n_tables: int, n_bits: int, dim: int):
    def assign(batches):
        p = planes(seed, n_tables, n_bits, dim).reshape(n_tables * n_bits, dim)
        weights = (1 << np.arange(n_bits, dtype=np.int64))[None, None, :]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(ids) == 0:
                continue
            vec_col = batch.column(1)
            v = np.asarray(vec_col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(ids), dim)
            bits = (v @ p.T >= 0.0).reshape(len(ids), n_tables, n_bits)
            buckets = (bits.astype(np.int64) * weights).sum(axis=2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.arange(n_tables, dtype=np.int32), len(ids)), pa.int32()),
                    pa.array(buckets.reshape(-1), pa.int64()),
                    pa.array(np.repeat(ids, n_tables), pa.int64()),
                ],
                names=["table_no", "bucket", "id"],
            )

    return assign


def build_index(vectors: DataFrame, id_col: str, n_tables: int = 20, n_bits: int = 8, seed: int = 20,
                dim: int | None = None) -> DataFrame:
    """Rows (table_no, bucket, id): one per table and vector."""
    if dim is None:
        _, dim = vector_stats(vectors.select(F.col(id_col).alias("id"), "features"))
    src = vectors.select(F.col(id_col).alias("id"), F.col("features").cast("array<double>"))
    return src.mapInArrow(_bucketer(seed, n_tables, n_bits, dim), INDEX_SCHEMA)


def save_index(index: DataFrame, path: str, params: dict) -> None:
    """Write the index partitioned by table_no, with its parameters beside it."""
    index.write.mode("overwrite").partitionBy("table_no").parquet(path.rstrip("/") + "/buckets")
    spark = index.sparkSession
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params STRING").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path.rstrip("/") + "/params")


def load_index(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    idx = spark.read.parquet(path.rstrip("/") + "/buckets").select("table_no", "bucket", "id")
    params = json.loads(spark.read.parquet(path.rstrip("/") + "/params").first()["params"])
    return idx, params


def place_vectors(vectors: DataFrame, id_col: str, n_bits: int, seed: int, dim: int) -> DataFrame:
    """(id, features, bucket, margins): the bucket in table 0, and the squared cosine to each of its planes."""

    def place(batches):
        p = planes(seed, 1, n_bits, dim)[0]
        p /= np.linalg.norm(p, axis=1, keepdims=True)
        for batch in batches:
            v = np.asarray(batch.column(1).flatten(), dtype=np.float64).reshape(batch.num_rows, dim)
            side = v @ p.T
            norms = np.maximum((v * v).sum(axis=1, keepdims=True), np.finfo(float).tiny)
            buckets = (side >= 0.0) @ (1 << np.arange(n_bits, dtype=np.int64))
            margins = pa.FixedSizeListArray.from_arrays(pa.array((side * side / norms).ravel()), n_bits)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(buckets), margins.cast(pa.list_(pa.float64()))],
                names=["id", "features", "bucket", "margins"],
            )

    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), "features")
    features = source.schema["features"].dataType.simpleString()
    return source.mapInArrow(place, f"id BIGINT, features {features}, bucket BIGINT, margins ARRAY<DOUBLE>")


def _probes(homes: DataFrame, n_bits: int, limit: int) -> DataFrame:
    """(home, bucket, step): the ``limit`` buckets that queries of bucket ``home`` visit, nearest first."""

    def probe(batches):
        flips = np.arange(1 << n_bits, dtype=np.int64)
        flipped = (flips[:, None] >> np.arange(n_bits) & 1).astype(np.float64)
        for batch in batches:
            for home, margins in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                nearest = np.argsort(flipped @ np.array(margins), kind="stable")[:limit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(nearest), home)), pa.array(flips[nearest] ^ home), pa.array(np.arange(len(nearest)))],
                    names=["home", "bucket", "step"],
                )

    return homes.select("home", "margins").mapInArrow(probe, "home BIGINT, bucket BIGINT, step BIGINT")


def _buckets_to_visit(queries: DataFrame, items: DataFrame, homes: DataFrame, k: int, metric: str, n_bits: int,
                      recall: float) -> int:
    """Fewest steps that reach the share ``recall`` of the sampled queries' exact neighbours."""
    sample = queries.select("id", "features", F.col("bucket").alias("home")).orderBy(F.xxhash64("id"), "id")
    sample = sample.limit(SAMPLED_QUERIES).persist()
    exact = exact_top_k(sample, items, k, metric).select(F.col("query_id").alias("q"), F.col("neighbor_id").alias("id"))
    steps = _probes(homes.join(sample.select("home").distinct(), "home", "left_semi"), n_bits, 1 << n_bits)
    reached = exact.join(items.select("id", "bucket"), "id").join(sample.select(F.col("id").alias("q"), "home"), "q")
    found = reached.join(steps, ["home", "bucket"]).groupBy("step").count().orderBy("step").collect()
    sample.unpersist()
    if not found:
        return 1 << n_bits
    share = np.cumsum([r["count"] for r in found]) / sum(r["count"] for r in found)
    return int(found[int(np.searchsorted(share, recall))]["step"]) + 1


class _RunningTop:
    """Best ``k`` items of one block of queries, fed with items in any order; ties to the smaller id.

    Queries may bring lists of item ids. These items are left out or, with ``only_hits``, they are
    all that is returned beside each query's first item.
    """

    def __init__(self, k: int, cosine: bool, batch_items: int = 0, only_hits: bool = False):
        self.only_hits = only_hits
        self.k, self.cosine = k, cosine
        self.batch_items = batch_items or max(1, SCORE_CELLS // 32)
        self.queries, self.items, self.waiting = [], [], 0
        self.q_ids = None

    def add(self, is_item: bool, ids: np.ndarray, vectors: np.ndarray, lists: list | None = None):
        if not is_item:
            self.queries.append((ids, vectors, lists or []))
            return
        if self.q_ids is None:
            self.q_ids, self.q = (np.concatenate(x) for x in list(zip(*self.queries))[:2])
            lists = [s for q in self.queries for s in q[2]] or None
            self.skip, self.hits = (None, lists) if self.only_hits else (lists, None)
            self.queries.clear()
            self.scores = np.full((len(self.q), self.k), -np.inf)
            self.found = np.zeros((len(self.q), self.k), dtype=np.int64)
        self.items.append((ids, vectors))
        self.waiting += len(ids)
        if self.waiting >= self.batch_items:
            self._score()

    def _score(self):
        items = ItemMatrix(*(np.concatenate(x) for x in zip(*self.items)), self.cosine)
        self.items, self.waiting = [], 0
        for a in range(0, len(self.q), QUERY_CHUNK):
            part = slice(a, a + QUERY_CHUNK)
            scores, found = self.scores[part], self.found[part]
            skip = None if self.skip is None else self.skip[part]
            rows, cols, new, ranks = items.top(self.q[part], self.k, floor=scores[:, -1], skip=skip)
            if not len(rows):
                continue
            new_scores = np.full((len(scores), ranks.max()), -np.inf)
            new_ids = np.zeros(new_scores.shape, dtype=np.int64)
            new_scores[rows, ranks - 1], new_ids[rows, ranks - 1] = new, items.ids[cols]
            scores, found = np.hstack([scores, new_scores]), np.hstack([found, new_ids])
            best = np.lexsort((found, -scores), axis=1)[:, : self.k]
            self.scores[part], self.found[part] = np.take_along_axis(scores, best, axis=1), np.take_along_axis(found, best, axis=1)

    def rows(self):
        if self.items:
            self._score()
        for a in range(0, len(self.q_ids) if self.q_ids is not None else 0, QUERY_CHUNK):
            q_ids, scores, found = (x[a : a + QUERY_CHUNK] for x in (self.q_ids, self.scores, self.found))
            r, c = np.nonzero(scores > -np.inf)
            if self.only_hits and len(r):
                kept = (c == 0) | named_in_lists(r, found[r, c], self.hits[a : a + QUERY_CHUNK])
                r, c = r[kept], c[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(q_ids[r]), pa.array((c + 1).astype(np.int32)), pa.array(found[r, c]), pa.array(scores[r, c])],
                names=["q", "rank", "i", "score"],
            )


def _stream_scorer(k: int, cosine: bool, dim: int, batch_items: int = 0, only_hits: bool = False):
    """Arrow task code over rows sorted by (home, part, is_item): each block's queries, then the items it visits."""

    def score(batches):
        block, top = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            home, part, is_item, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(4))
            vectors = np.asarray(batch.column(4).flatten(), dtype=np.float64).reshape(len(ids), dim)
            changes = (np.diff(home) != 0) | (np.diff(part) != 0) | (np.diff(is_item.astype(np.int8)) != 0)
            edges = [0, *(np.flatnonzero(changes) + 1), len(ids)]
            for a, b in zip(edges, edges[1:]):
                if (home[a], part[a]) != block:
                    if top:
                        yield from top.rows()
                    block, top = (home[a], part[a]), _RunningTop(k, cosine, batch_items, only_hits)
                lists = None
                if batch.num_columns > 5 and not is_item[a]:
                    lists = [s.values.to_numpy(zero_copy_only=False) for s in batch.column(5)[a:b]]
                top.add(bool(is_item[a]), ids[a:b], vectors[a:b], lists)
        if top:
            yield from top.rows()

    return score


def _query_block(queries: DataFrame, n_queries: int) -> int:
    """Queries per block: a few blocks per core, within the limits."""
    return max(QUERY_BLOCK, min(LARGE_QUERY_BLOCK, math.ceil(n_queries / (4 * queries.sparkSession.sparkContext.defaultParallelism))))


def stream_all(queries: DataFrame, items: DataFrame, k: int, metric: str, query_id: str, item_id: str, dim: int,
               n_queries: int, skip: str | None = None, hits: str | None = None) -> DataFrame:
    """Exact top-k, as (q, rank, i, score): every item streams past every block of queries.

    ``skip`` names a column of ``queries`` with the item ids that a query must not get; with ``hits``
    only the first item and those that this column names are returned.
    """
    lists = skip or hits
    parts = math.ceil(n_queries / _query_block(queries, n_queries))
    home, part = F.lit(0).cast("bigint").alias("home"), F.pmod(F.xxhash64(query_id), F.lit(parts)).cast("int").alias("part")
    visiting = queries.select(home, part, F.lit(False).alias("is_item"), F.col(query_id).cast("bigint").alias("id"), "features",
                              *([F.col(lists).alias("lists")] if lists else []))
    visited = items.select(home, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("is_item"),
                           F.col(item_id).cast("bigint").alias("id"), "features",
                           *([F.lit(None).cast("array<bigint>").alias("lists")] if lists else []))
    blocks = visiting.unionByName(visited).repartition(parts, "home", "part").sortWithinPartitions("home", "part", "is_item")
    scorer = _stream_scorer(k, metric == "cosine", dim, topk.LARGE_ITEM_BLOCK, hits is not None)
    return blocks.mapInArrow(scorer, "q BIGINT, rank INT, i BIGINT, score DOUBLE")


def ann_top_k(queries: DataFrame, items: DataFrame, k: int, metric: str, query_id: str, item_id: str,
              n_bits: int | None = None, seed: int = 20, recall: float = TARGET_RECALL) -> DataFrame:
    """Approximate top-k by bucket search: (q, rank, i, score) with exact scores."""
    (n_queries, _), (n_items, dim) = pair_stats(queries.select("features"), items.select("features"))
    if not n_queries or not n_items:
        return queries.sparkSession.createDataFrame([], "q BIGINT, rank INT, i BIGINT, score DOUBLE")
    bits = n_bits or int(min(MAX_PROBE_BITS, max(2, round(math.log2(n_queries / (_query_block(queries, n_queries) / 2))))))
    q, it = place_vectors(queries, query_id, bits, seed, dim), place_vectors(items, item_id, bits, seed, dim)
    return search_placed(q, it, k, metric, bits, dim, n_queries, n_items, recall)


def search_placed(q: DataFrame, it: DataFrame, k: int, metric: str, bits: int, dim: int, n_queries: int, n_items: int,
                  recall: float = TARGET_RECALL, prune: bool = False) -> DataFrame:
    """The bucket search over vectors that ``place_vectors`` has put in their buckets.

    With ``prune``, items are read only from the buckets that some query visits, which
    pays off where ``it`` is stored by bucket.
    """
    query_block = _query_block(q, n_queries)
    homes = q.groupBy(F.col("bucket").alias("home")).agg(
        F.ceil(F.count(F.lit(1)) / query_block).cast("int").alias("parts"),
        F.array(*[F.avg(F.col("margins")[j]) for j in range(bits)]).alias("margins"),
    )
    steps = _buckets_to_visit(q, it, homes, k, metric, bits, recall)
    if prune:
        # At most one number per bucket of the index.
        buckets = [r["bucket"] for r in _probes(homes, bits, steps).select("bucket").distinct().collect()]
        it = it.where(F.col("bucket").isin(buckets))
    parts = homes.select("home", "parts")
    if not prune and n_items * (dim * 4 + 24) <= topk.BROADCAST_LIMIT_BYTES:
        return _search_broadcast(q, it, k, metric, bits, dim, homes, steps, math.ceil(n_queries / query_block), n_items)
    visiting = q.withColumnRenamed("bucket", "home").join(parts, "home").select(
        "home", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(False).alias("is_item"), "id", "features"
    )
    visited = _probes(homes, bits, steps).join(parts, "home").join(it.select("bucket", "id", "features"), "bucket").select(
        "home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_item"), "id", "features"
    )
    # Scoring costs more than reading: partitions follow the number of blocks, not their bytes.
    n_blocks = 2 * math.ceil(n_queries / query_block)
    n_visited = n_blocks * n_items * steps / (1 << bits)
    n_parts = max(min(n_blocks, 4 * q.sparkSession.sparkContext.defaultParallelism), math.ceil(n_visited / TASK_ROWS))
    blocks = visiting.unionByName(visited).repartition(n_parts, "home", "part").sortWithinPartitions("home", "part", "is_item")
    return blocks.mapInArrow(_stream_scorer(k, metric == "cosine", dim), "q BIGINT, rank INT, i BIGINT, score DOUBLE")


def _search_broadcast(q: DataFrame, it: DataFrame, k: int, metric: str, bits: int, dim: int, homes: DataFrame, steps: int,
                      n_parts: int, n_items: int) -> DataFrame:
    """The bucket search over items that fit a broadcast: each task gets them once, so only queries are shuffled."""
    margins = {r["home"]: r["margins"] for r in homes.select("home", "margins").collect()}  # one row per bucket
    queries = q.select(F.col("bucket").alias("home"), "id", "features").join(homes.select("home", "parts"), "home")
    part = F.pmod(F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")), F.lit(n_parts))
    block = F.pmod(F.xxhash64("id"), F.lit(math.ceil(n_items / topk.ITEM_BLOCK)))
    blocks = it.groupBy(block).agg(F.collect_list(F.struct("id", "bucket", "features")).alias("m")).select(
        F.col("m.id").alias("i_ids"), F.col("m.bucket").alias("i_buckets"), F.flatten("m.features").alias("i_vecs")
    )
    rows = topk.items_first(queries, part, n_parts, blocks, ("home",)).select("home", "id", "features", "i_ids", "i_buckets", "i_vecs")

    def score(batches):
        items, held, home = [], None, None
        flips = np.arange(1 << bits, dtype=np.int64)
        flipped = (flips[:, None] >> np.arange(bits) & 1).astype(np.float64)
        for batch in batches:
            first = batch.column(0).null_count  # rows with items come first
            if first:
                columns = (batch.column(c).slice(0, first).flatten().to_numpy(zero_copy_only=False) for c in (3, 4, 5))
                items.append([np.array(c) for c in columns])
            if first == batch.num_rows:
                continue
            if held is None:
                held = [np.concatenate(x) for x in zip(*items)]
                held[2] = held[2].reshape(-1, dim)
                items.clear()
            queries = batch.slice(first)
            homes, ids = (queries.column(c).to_numpy() for c in (0, 1))
            vectors = np.asarray(queries.column(2).flatten(), dtype=np.float64).reshape(len(ids), dim)
            edges = [0, *(np.flatnonzero(np.diff(homes)) + 1), len(ids)]
            for a, b in zip(edges, edges[1:]):
                if homes[a] != home:
                    home = homes[a]
                    visited = np.zeros(1 << bits, bool)
                    visited[flips[np.argsort(flipped @ np.array(margins[home]), kind="stable")[:steps]] ^ home] = True
                    met = visited[held[1]]
                    near = ItemMatrix(held[0][met], held[2][met].astype(np.float64), metric == "cosine") if met.any() else None
                for c in range(a, b, QUERY_CHUNK) if near else ():
                    part = slice(c, min(b, c + QUERY_CHUNK))
                    found, cols, scores, ranks = near.top(vectors[part], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part][found]), pa.array(ranks.astype(np.int32)), pa.array(near.ids[cols]), pa.array(scores)],
                        names=["q", "rank", "i", "score"],
                    )

    return rows.mapInArrow(score, "q BIGINT, rank INT, i BIGINT, score DOUBLE")


def capped_search(query_index: DataFrame, item_index: DataFrame, queries: DataFrame, items: DataFrame, k: int, metric: str,
                  query_id: str, item_id: str, search_k: int) -> DataFrame:
    """Top-k among each query's ``search_k`` candidates: (q, rank, i, score, n_candidates).

    A query that shares no bucket with any item has no row.
    """
    size = item_index.agg(F.count(F.lit(1)), F.max("table_no"), F.max("bucket")).first()
    n_items, dim = vector_stats(items.select("features"))
    if not size[0] or not n_items:
        return queries.sparkSession.createDataFrame([], CAPPED_SCHEMA)
    width = size[2] + 1
    if 4 * size[0] + (4 * dim + 8) * n_items > INDEX_LIMIT_BYTES or width * (size[1] + 1) >= 1 << 31:
        return _capped_join(query_index, item_index, queries, items, k, metric, query_id, item_id, search_k)

    def with_keys(index, vectors, id_col):
        keys = index.groupBy("id").agg(F.collect_list((F.col("table_no") * F.lit(width) + F.col("bucket")).cast("int")).alias("keys"))
        return keys.join(vectors.select(F.col(id_col).alias("id"), "features"), "id")

    asked = with_keys(query_index.where(F.col("bucket") < width).where(F.col("table_no") <= size[1]), queries, query_id)
    block = F.pmod(F.xxhash64("id"), F.lit(math.ceil(n_items / topk.ITEM_BLOCK)))
    blocks = with_keys(item_index, items, item_id).groupBy(block).agg(F.collect_list(F.struct("id", "keys", "features")).alias("m")).select(
        F.col("m.id").alias("i_ids"), F.transform("m", lambda m: F.size(m["keys"])).alias("i_sizes"),
        F.flatten("m.keys").alias("i_keys"), F.flatten("m.features").alias("i_vecs"),
    )
    parts = 2 * queries.sparkSession.sparkContext.defaultParallelism
    rows = topk.items_first(asked, F.pmod(F.xxhash64("id"), F.lit(parts)), parts, blocks)
    rows = rows.select("id", "keys", "features", "i_ids", "i_sizes", "i_keys", "i_vecs")
    return rows.mapInArrow(_capped_scorer(k, metric == "cosine", dim, search_k), CAPPED_SCHEMA)


def _in_order(products: np.ndarray) -> np.ndarray:
    """Sums over the first axis, element by element as ``dot`` adds them."""
    total = products[0].copy()
    for row in products[1:]:
        total += row
    return total


class _Postings:
    """The items of a hyperplane index by bucket, with their vectors."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids), dtype=np.int32)
        owners = np.repeat(place, sizes)
        entries = keys.astype(np.int64) << 32 | owners
        entries.sort()
        self.keys, self.owners = (entries >> 32).astype(np.int32), entries.astype(np.int32)
        self.ids, self.vectors = ids[order], vectors[order]

    def candidates(self, keys: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` items that share the most buckets with a query, ties to the smaller id."""
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        met = np.concatenate([self.owners[a:b] for a, b in zip(low, high)])
        if len(met) > len(self.ids) // 8:
            counts = np.bincount(met, minlength=len(self.ids))
            found = np.flatnonzero(counts)
            counts = counts[found]
        else:
            found, counts = np.unique(met, return_counts=True)
        if len(found) > most:
            # Few distinct counts: 16-bit numbers sort in linear time.
            found = found[np.argsort(-counts.astype(np.int16), kind="stable")[:most]]
        return found


def _capped_scorer(k: int, cosine: bool, dim: int, search_k: int):
    """Arrow task code over the rows of ``items_first``: all items by bucket, then queries with their buckets."""

    def flat(column, dtype):
        return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)

    def score(batches):
        blocks, items = [], None
        for batch in batches:
            asked = np.flatnonzero(batch.column(0).is_valid())
            first = int(asked[0]) if len(asked) else batch.num_rows
            if first:
                part = batch.slice(0, first)
                blocks.append([flat(part.column(c), t) for c, t in ((3, np.int64), (4, np.int64), (5, np.int32), (6, np.float64))])
            if not len(asked):
                continue
            if items is None:
                ids, sizes, keys, vectors = (np.concatenate(x) for x in zip(*blocks))
                items = _Postings(ids, sizes, keys, vectors.reshape(len(ids), dim))
                blocks.clear()
            found = []
            for q, keys, vector in zip(*(batch.column(c).slice(first) for c in range(3))):
                near = items.candidates(keys.values.to_numpy(), search_k)
                if not len(near):
                    continue
                q_vector, vectors = vector.values.to_numpy(zero_copy_only=False).astype(np.float64), items.vectors[near].T
                scores = _in_order(vectors * q_vector[:, None])
                if cosine:
                    norms = np.sqrt(_in_order(q_vector * q_vector)) * np.sqrt(_in_order(vectors * vectors))
                    scores = np.divide(scores, norms, out=np.zeros_like(scores), where=norms != 0)
                best = np.lexsort((near, -scores))[:k]
                n = len(best)
                found.append((np.full(n, q.as_py()), np.arange(1, n + 1, dtype=np.int32), items.ids[near[best]], scores[best], np.full(n, len(near))))
                if len(found) == QUERY_CHUNK:
                    yield _capped_rows(found)
                    found = []
            if found:
                yield _capped_rows(found)

    return score


def _capped_rows(found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["q", "rank", "i", "score", "n_candidates"])


def _capped_join(query_index: DataFrame, item_index: DataFrame, queries: DataFrame, items: DataFrame, k: int, metric: str,
                 query_id: str, item_id: str, search_k: int) -> DataFrame:
    """``capped_search`` for an index that no task can hold: every candidate is a row."""
    meets = query_index.withColumnRenamed("id", "q").join(item_index.withColumnRenamed("id", "i"), ["table_no", "bucket"])
    order = Window.partitionBy("q").orderBy(F.desc("count"), "i")
    cands = meets.groupBy("q", "i").count().withColumn("_c", F.row_number().over(order)).filter(F.col("_c") <= search_k)
    qv = queries.select(F.col(query_id).alias("q"), F.col("features").alias("_qf"))
    iv = items.select(F.col(item_id).alias("i"), F.col("features").alias("_if"))
    s = dot("_qf", "_if")
    if metric == "cosine":
        norms = F.sqrt(dot("_qf", "_qf")) * F.sqrt(dot("_if", "_if"))
        s = F.when(norms == 0, F.lit(0.0)).otherwise(s / norms)
    scored = cands.select("q", "i").join(qv, "q").join(iv, "i").select("q", "i", s.alias("score"))
    n_candidates = cands.groupBy("q").agg(F.count(F.lit(1)).alias("n_candidates"))
    return rank_candidates(scored, k).join(n_candidates, "q")


def ann_similar(vectors: DataFrame, id_col: str, k: int = 500, n_bits: int | None = None, seed: int = 20) -> DataFrame:
    """Approximate top-k neighbours by cosine among the vectors of one table."""
    out = ann_top_k(vectors, vectors, k, "cosine", id_col, id_col, n_bits, seed)
    return out.select(F.col("q").alias("query_id"), "rank", F.col("i").alias("neighbor_id"), "score")


def ann_recommend(reader_vectors: DataFrame, title_vectors: DataFrame, k: int = 500, n_bits: int | None = None,
                  seed: int = 20) -> DataFrame:
    """Approximate top-k books per reader by inner product."""
    out = ann_top_k(reader_vectors, title_vectors, k, "dot", "user_id", "book_id", n_bits, seed)
    return out.select(F.col("q").alias("user_id"), "rank", F.col("i").alias("book_id"), "score")
