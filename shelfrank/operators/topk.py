"""Exact top-k retrieval between two vector tables, computed block against block.

Scoring every query against every item is the definition of exact retrieval, but
the pairs never become rows. Both tables are cut into blocks of bounded size (a
hash of the id picks the block, so blocks stay balanced however ids are spread),
and scoring runs on dense NumPy arrays inside Arrow tasks.

* When the item table is below a checked size it is broadcast: a task joins the item
  blocks into one matrix, once, and ranks its queries against all items.
* Otherwise large groups of queries stay in a task each, and all items stream past them.

Items of similar direction and length stand together, so that most of them are ruled out
as a group. A single-precision matrix product picks the few of the rest that can reach a
list, and only those get an exact score (``ItemMatrix``). No merge shuffle follows.

Ties go to the smaller item id everywhere: items are in id order and selections are
stable. Only k rows per query leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.runtime import ship_by_value

ship_by_value(__name__)

QUERY_BLOCK = 2048
ITEM_BLOCK = 4096
# Items that a group of queries meets at once when the item table is too large to broadcast.
LARGE_ITEM_BLOCK = 262_144
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Score cells (query x item) held at once per task: 8M doubles = 64 MB.
SCORE_CELLS = 8 * 1024 * 1024
TILE_CELLS = 32 * 1024
# Queries scored together, and items per matrix product of the filter.
QUERY_CHUNK = 512
FILTER_TILE = 512
# Directions by which the filter groups items, and steps in which it tells a query's angle to a tile of them.
FILTER_GROUPS = 64
FILTER_ANGLES = 64
# Up to so many items are scored without the filter; of more, at most the second number set its bounds.
FILTER_ITEMS = 4096
FILTER_SAMPLE = 8192
# Candidates that a chunk of queries may hold at once.
FILTER_CELLS = 4 * 1024 * 1024

CANDIDATE_SCHEMA = "q BIGINT, i BIGINT, score DOUBLE, r INT"


def _count_and_length(per_length: list, table: str) -> tuple[int, int]:
    """(rows, vector length) from one row per distinct length; more than one length is an error."""
    if len(per_length) > 1:
        common = max(per_length, key=lambda r: (r["count"], -r["d"]))
        others = sum(r["count"] for r in per_length) - common["count"]
        raise ValueError(f"{others} vectors of the {table} table do not have the length {common['d']} of the others")
    return (int(per_length[0]["count"]), int(per_length[0]["d"])) if per_length else (0, 0)


def vector_stats(vectors: DataFrame) -> tuple[int, int]:
    """(rows, vector length) of a ``(id, features)`` table.

    Only one row per distinct length reaches the driver.
    """
    return _count_and_length(vectors.groupBy(F.size("features").alias("d")).count().collect(), "vector")


def pair_stats(queries: DataFrame, items: DataFrame) -> tuple[tuple[int, int], tuple[int, int]]:
    """``vector_stats`` of both tables from a single job (one small row per side and length)."""
    sides = [
        t.groupBy(F.size("features").alias("d")).count().withColumn("side", F.lit(name))
        for name, t in (("query", queries), ("item", items))
    ]
    rows = sides[0].unionByName(sides[1]).collect()
    query, item = (_count_and_length([r for r in rows if r["side"] == name], name) for name in ("query", "item"))
    return query, item


def _blocks(vectors: DataFrame, id_col: str, n_blocks: int) -> DataFrame:
    """One row per block of items: their ids, and their vectors flattened."""
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks))
    grouped = vectors.groupBy(block).agg(F.collect_list(F.struct(F.col(id_col).cast("bigint").alias("id"), F.col("features").alias("v"))).alias("m"))
    return grouped.select(F.col("m.id").alias("i_ids"), F.flatten("m.v").alias("i_vecs"))


def items_first(queries: DataFrame, part: Column, parts: int, items: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Rows that bring each of ``parts`` tasks the broadcast table ``items`` once, and then its queries.

    ``part`` tells a query's task. Rows have the columns of both tables; those of the other table are null.
    The first column of ``items`` is an array that is never empty.
    """
    spark = queries.sparkSession
    asks = spark.range(parts).select(F.col("id").cast("int").alias("_part"), F.lit(True).alias("_items"))
    rows = queries.withColumns({"_part": part.cast("int"), "_items": F.lit(False)}).unionByName(asks, allowMissingColumns=True)
    rows = rows.repartitionById(parts, "_part").join(F.broadcast(items.withColumn("_items", F.size(items.columns[0]) > 0)), "_items", "left")
    return rows.sortWithinPartitions(F.desc("_items"), *order).drop("_part", "_items")


def _scores(q: np.ndarray, it: np.ndarray, cosine: bool) -> np.ndarray:
    """Inner products (or cosines) of every query row with every item row, in float64.

    Products are summed element by element in array order, so equal vectors get equal
    scores wherever they stand; a matrix multiply may round them differently, and ties
    would then not go to the smaller id. The sums run over tiles that fit the cache.
    """
    s = np.empty((len(q), len(it)))
    columns = np.ascontiguousarray(it.T)
    step = max(1, TILE_CELLS // max(1, len(it)))
    for a in range(0, len(q), step):
        tile, rows = s[a : a + step], q[a : a + step]
        np.multiply(rows[:, 0:1], columns[0], out=tile)
        for j in range(1, q.shape[1]):
            tile += rows[:, j : j + 1] * columns[j]
    if cosine:
        denom = np.sqrt((q * q).sum(axis=1))[:, None] * np.sqrt((it * it).sum(axis=1))[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            s = np.where(denom == 0.0, 0.0, s / denom)
    return s


def _top_rows(s: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the ``keep[row]`` best columns by (score desc, column asc).

    Columns are in ascending id order, so a column tie-break is an id tie-break.
    Returns (row index, column index, rank within row, 1-based) arrays.
    """
    nq, ni = s.shape
    kk = int(min(ni, keep.max())) if nq else 0
    if kk <= 0:
        e = np.empty(0, dtype=np.int64)
        return e, e, e
    if kk >= ni:
        cols = np.argsort(-s, axis=1, kind="stable")
    else:
        least = np.partition(s, ni - kk, axis=1)[:, ni - kk][:, None]
        sel = s >= least
        # Where more items tie at the cut than fit, the first ones by id stay.
        for r in np.flatnonzero(np.count_nonzero(sel, axis=1) > kk):
            tied = np.flatnonzero(s[r] == least[r])
            sel[r, tied[kk - np.count_nonzero(s[r] > least[r]) :]] = False
        cols = np.nonzero(sel)[1].reshape(nq, kk)
        vals = np.take_along_axis(s, cols, axis=1)
        cols = np.take_along_axis(cols, np.argsort(-vals, axis=1, kind="stable"), axis=1)
    ranks = np.broadcast_to(np.arange(1, cols.shape[1] + 1), cols.shape)
    mask = ranks <= np.minimum(keep, ni)[:, None]
    mask &= np.take_along_axis(s, cols, axis=1) > -np.inf
    rows = np.broadcast_to(np.arange(nq)[:, None], cols.shape)
    return rows[mask], cols[mask], ranks[mask]


def _tiles(vectors: np.ndarray, lengths: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors that puts similar ones together, and where each tile of it starts.

    A few rounds of k-means on evenly spaced vectors give the groups. Within a group, vectors
    stand by length or, without ``lengths``, by closeness to the group's centre.
    """
    sample = vectors[:: -(-len(vectors) // (64 * FILTER_GROUPS))]
    centres = sample[:: -(-len(sample) // FILTER_GROUPS)].copy()
    for _ in range(4):
        nearest = np.argmax(sample @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)
        for g in np.unique(nearest):
            centres[g] = sample[nearest == g].mean(axis=0)
    group, near = np.empty(len(vectors), np.int16), np.empty(len(vectors), np.float32)
    for a in range(0, len(vectors), TILE_CELLS):
        part = slice(a, a + TILE_CELLS)
        products = vectors[part] @ centres.T
        group[part] = np.argmax(products - (centres * centres).sum(axis=1) / 2, axis=1)
        near[part] = np.take_along_axis(products, group[part, None].astype(np.int64), axis=1)[:, 0]
    order = np.lexsort((-(near if lengths is None else lengths), group))
    first = np.searchsorted(group[order], np.arange(len(centres)))
    return order, np.flatnonzero((np.arange(len(vectors)) - first[group[order]]) % FILTER_TILE == 0)


def _reach(vectors: np.ndarray, starts: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Each tile's mean direction, and what its vectors' products with a unit vector are at most.

    The second table has a column for every step of the cosine between unit vector and direction.
    A vector with the parts x along and y across the direction has a product of at most
    ``x cos(a) + y sin(a)`` at the angle a. Between two angles that are w apart this is at most
    the larger end divided by cos(w / 2), if positive.
    """
    axes = np.add.reduceat(vectors, starts, axis=0)
    length = np.sqrt((axes * axes).sum(axis=1, keepdims=True))
    axes = np.divide(axes, length, out=np.zeros_like(axes), where=length > 0)
    along = (vectors * np.repeat(axes, np.diff(starts, append=len(vectors)), axis=0)).sum(axis=1)
    across = np.sqrt(np.maximum((vectors * vectors).sum(axis=1) - along * along, 0))
    angles = np.arccos(np.linspace(-1, 1, FILTER_ANGLES + 1))
    ends = np.stack([np.maximum.reduceat(along * np.float32(np.cos(a)) + across * np.float32(np.sin(a)), starts) for a in angles], axis=1)
    most = np.maximum(ends[:, 1:], ends[:, :-1])
    return axes, np.where(most > 0, most / np.cos(np.diff(angles) / 2), most).astype(np.float32) + np.float32(slack)


class ItemMatrix:
    """Items of one task, prepared once for scoring many queries.

    A single-precision matrix product over scaled vectors tells which items can reach a
    query's list; only those get their exact score. Tiles of similar items that cannot reach
    it are left out of the product. The rounding errors are bounded, so no item of the exact
    list is missed, and the bound on a query's k-th score comes from every n-th item.
    Queries that the bound does not suit are scored against all items.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cosine: bool):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.cosine = ids[order], vectors[order], cosine
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.largest = float(self.norms.max()) if len(ids) else 0.0
        self.filtered = len(ids) > FILTER_ITEMS and np.isfinite(self.largest) and self.largest > 0
        if self.filtered:
            scale = np.where(self.norms > 0, self.norms, 1.0)[:, None] if cosine else self.largest
            scaled = (self.vectors / scale).astype(np.float32)
            self.error = (vectors.shape[1] + 8) * 2.0**-22
            # Long items have the highest inner products, so the longest quarter tells the bound best.
            pool = np.arange(len(ids))
            if not cosine:
                pool = np.argsort(-self.norms, kind="stable")[: max(FILTER_SAMPLE, len(ids) // 4)]
            self.sample = np.ascontiguousarray(scaled[pool[:: -(-len(pool) // FILTER_SAMPLE)]].T)
            self.share = self.sample.shape[1] / len(pool)
            self.order, self.starts = _tiles(scaled, None if cosine else self.norms)
            self.scaled = scaled[self.order]
            # A rounded cosine e off may stand for an angle that is sqrt(2 e) off.
            self.axes, self.reach = _reach(self.scaled, self.starts, 2 * np.sqrt(2 * self.error))

    def top(self, q: np.ndarray, k: int, floor: np.ndarray | None = None, skip: list | None = None):
        """(row, item column, score, rank from 1) of each query's best ``k`` items, by row and rank.

        Items below a query's ``floor`` may be left out. ``skip`` has the item ids that each query must not get.
        """
        if skip is not None:
            skip = [self._columns(ids) for ids in skip]
        rest = np.arange(len(q))
        found = []
        if self.filtered:
            done, best = self._filtered(q, k, floor, skip)
            found.append(best)
            rest = np.flatnonzero(~done)
            zero = rest[~q[rest].any(axis=1)]
            if len(zero):  # every score is 0, so the smallest ids win
                rest = np.setdiff1d(rest, zero)
                first = [np.arange(min(len(self.ids), k))] * len(zero)
                if skip is not None:
                    first = [np.setdiff1d(np.arange(min(len(self.ids), k + len(skip[r]))), skip[r])[:k] for r in zero]
                rows, cols = np.repeat(zero, [len(c) for c in first]), np.concatenate(first)
                found.append((rows, cols, np.zeros(len(rows)), np.concatenate([np.arange(1, len(c) + 1) for c in first])))
        step = max(1, SCORE_CELLS // max(1, len(self.ids)))
        for a in range(0, len(rest), step):
            part = rest[a : a + step]
            s = _scores(q[part], self.vectors, self.cosine)
            if skip is not None:
                for j, row in enumerate(part):
                    s[j, skip[row]] = -np.inf
            rows, cols, ranks = _top_rows(s, np.full(len(part), k))
            found.append((part[rows], cols, s[rows, cols], ranks))
        if len(found) == 1:
            return found[0]
        rows, cols, scores, ranks = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4
        order = np.argsort(rows, kind="stable")
        return rows[order], cols[order], scores[order], ranks[order]

    def _columns(self, ids: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at[self.ids[at] == ids]

    def _filtered(self, q, k, floor, skip):
        """Which queries the filter could serve, and their best items as in ``top``."""
        n, n_rows = len(self.ids), len(q)
        norms = np.sqrt((q * q).sum(axis=1))
        done = np.isfinite(norms) & (norms > 0)
        length = np.where(done, norms, 1.0)
        unit = np.where(done[:, None], q / length[:, None], 0.0).astype(np.float32)
        # The k-th of all items is about the k*share-th of the sample; some more, so that the bound is rarely too high.
        wanted = np.full(n_rows, float(k))
        if skip is not None:  # in few steps, so that one partition of the sample serves all
            wanted *= 2 ** np.ceil(np.log2(1 + np.array([len(x) for x in skip]) / k))
        expected = wanted * self.share
        place = np.ceil(expected + 4 * np.sqrt(expected) + 4).astype(np.int64)
        done &= place < self.sample.shape[1] // 2
        if not done.any():
            return done, tuple(np.empty(0, t) for t in (np.int64, np.int64, np.float64, np.int64))
        sampled = unit @ self.sample
        places = sampled.shape[1] - np.minimum(place, sampled.shape[1] // 2)
        sampled.partition(np.unique(places), axis=1)
        bound = sampled[np.arange(n_rows), places].astype(np.float64)
        low = np.full(n_rows, -np.inf)
        if floor is not None:
            low = (floor if self.cosine else floor / (length * self.largest)) - 2 * self.error
        bound = np.where(done, np.maximum(bound, low), np.inf)
        limit = np.nextafter(bound.astype(np.float32), np.float32(-np.inf))[:, None]
        cosines = self.axes @ unit.T
        step = np.clip((cosines + 1) * (FILTER_ANGLES / 2), 0, FILTER_ANGLES - 1).astype(np.int64)
        tile, active = np.nonzero(np.take_along_axis(self.reach, step, axis=1) >= limit[:, 0])
        edges = np.searchsorted(tile, np.arange(len(self.starts) + 1))
        ends = np.append(self.starts, n)
        # Many equal scores at the bound would fill the memory: such queries go without the filter.
        most = max(FILTER_CELLS // n_rows, 4 * k)
        parts, room = [(np.empty(0, np.int16), np.empty(0, np.int32), np.empty(0, np.float32))], FILTER_CELLS
        for t in np.flatnonzero(np.diff(edges)):
            rows, a, b = active[edges[t] : edges[t + 1]], ends[t], ends[t + 1]
            product = unit[rows] @ self.scaled[a:b].T
            passed = np.flatnonzero(product >= limit[rows])
            row, col = np.divmod(passed, b - a)
            parts.append((rows[row].astype(np.int16), (col + a).astype(np.int32), product.ravel()[passed]))
            room -= len(passed)
            if room < 0:
                crowded = sum(np.bincount(p[0], minlength=n_rows) for p in parts) > most
                done[crowded] = False
                limit[crowded] = np.inf
                parts = [tuple(np.concatenate(x) for x in zip(*parts))]
                parts = [tuple(x[~crowded[parts[0][0]]] for x in parts[0])]
                room = max(FILTER_CELLS - len(parts[0][0]), FILTER_CELLS // 4)
        row, col, near = (np.concatenate(x) for x in zip(*parts))
        done &= np.bincount(row, minlength=n_rows) <= most
        order = np.argsort(row, kind="stable")
        order = order[done[row[order]]]
        row, col, near = row[order].astype(np.int64), self.order[col[order]], near[order]
        if skip is not None:
            barred = np.concatenate([r * n + np.asarray(c, dtype=np.int64) for r, c in enumerate(skip)])
            allowed = ~np.isin(row * n + col, barred)
            row, col, near = row[allowed], col[allowed], near[allowed]
        table, _ = _by_row(row, near, n_rows, np.float32(-np.inf))
        kth = np.full(n_rows, -np.inf)
        if table.shape[1] >= k:
            kth = np.partition(table, table.shape[1] - k, axis=1)[:, table.shape[1] - k].astype(np.float64)
        # Complete if the list's end lies clear of the bound, or if everything above the floor was taken.
        done &= (kth - 2 * self.error > bound) | (bound <= low)
        keep = done[row] & (near >= kth[row] - 2 * self.error)
        row, col = np.divmod(np.sort(row[keep] * n + col[keep]), n)
        scores = self._exact(q, norms, row, col)
        table, columns = _by_row(row, scores, n_rows, -np.inf, col)
        order = np.argsort(-table, axis=1, kind="stable")[:, :k]
        table, columns = np.take_along_axis(table, order, axis=1), np.take_along_axis(columns, order, axis=1)
        row, rank = np.nonzero(table > -np.inf)
        return done, (row, columns[row, rank], table[row, rank], rank + 1)

    def _exact(self, q: np.ndarray, norms: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        """The scores that ``_scores`` gives these pairs, summed in the same order."""
        s = np.empty(len(row))
        for a in range(0, len(row), TILE_CELLS // 16):
            part = slice(a, a + TILE_CELLS // 16)
            products = q[row[part]]
            products *= self.vectors[col[part]]
            s[part] = products[:, 0]
            for j in range(1, q.shape[1]):
                s[part] += products[:, j]
        if self.cosine:
            denom = norms[row] * self.norms[col]
            with np.errstate(divide="ignore", invalid="ignore"):
                s = np.where(denom == 0.0, 0.0, s / denom)
        return s


def _by_row(row: np.ndarray, values: np.ndarray, n_rows: int, fill, columns: np.ndarray | None = None):
    """Values (and columns) as a table, short rows filled up at the end; equal ``row`` numbers stand together."""
    counts = np.bincount(row, minlength=n_rows)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    at = np.arange(len(row)) - np.repeat(starts, np.diff(starts, append=len(row)))
    table = np.full((n_rows, int(counts.max()) if len(counts) else 0), fill, dtype=values.dtype)
    table[row, at] = values
    if columns is None:
        return table, None
    places = np.zeros(table.shape, dtype=np.int64)
    places[row, at] = columns
    return table, places


def named_in_lists(rows: np.ndarray, ids: np.ndarray, lists: list) -> np.ndarray:
    """Which of the (row, id) pairs have their id in the row's list."""
    known, at = np.unique(np.concatenate(lists), return_inverse=True)
    if not len(known):
        return np.zeros(len(rows), dtype=bool)
    pairs = np.repeat(np.arange(len(lists)), [len(x) for x in lists]) * len(known) + at
    place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    named = known[place] == ids
    named[named] = np.isin(rows[named] * len(known) + place[named], pairs)
    return named


def _score_block(q_ids, q, k, items: ItemMatrix, skip=None, hits=None, label: pa.Array | None = None):
    """Best ``k`` items of every query of a block, in memory-bounded chunks of queries.

    With ``hits``, a list of item ids per query, only the first item and those of the list are returned.
    ``label`` has a value per query that its rows repeat.
    """
    for a in range(0, len(q_ids), QUERY_CHUNK):
        part = slice(a, a + QUERY_CHUNK)
        rows, cols, scores, ranks = items.top(q[part], k, skip=None if skip is None else skip[part])
        if hits is not None and len(rows):
            kept = (ranks == 1) | named_in_lists(rows, items.ids[cols], hits[part])
            rows, cols, scores, ranks = rows[kept], cols[kept], scores[kept], ranks[kept]
        if len(rows):
            arrays = [pa.array(q_ids[part][rows]), pa.array(items.ids[cols]), pa.array(scores), pa.array(ranks.astype(np.int32))]
            if label is not None:
                arrays.append(label.take(pa.array(a + rows)))
            yield pa.RecordBatch.from_arrays(arrays, names=["q", "i", "score", "r", "label"][: len(arrays)])


def _scorer(k: int, cosine: bool, dim: int, lists: str | None = None, label: bool = False):
    """Arrow task code over the rows of ``items_first``: all items, joined into one matrix, then queries.

    Every query is ranked against all items, so ranks are final. ``lists`` tells what the
    queries' own lists of item ids are for: "skip" or "hits". With ``label``, a query's value
    in the last column is repeated in its rows.
    """

    def score(batches):
        blocks, items = [], None
        for batch in batches:
            first = batch.num_rows - batch.column(2).null_count  # rows with items come first
            if first:
                ids, vectors = (batch.column(c).slice(0, first).flatten().to_numpy(zero_copy_only=False) for c in (2, 3))
                blocks.append((np.array(ids), vectors.astype(np.float64).reshape(len(ids), dim)))
            if first == batch.num_rows:
                continue
            if items is None:
                items = ItemMatrix(*(np.concatenate(x) for x in zip(*blocks)), cosine)
                blocks.clear()
            queries = batch.slice(first)
            vectors = np.asarray(queries.column(1).flatten(), dtype=np.float64).reshape(queries.num_rows, dim)
            own = {lists: [s.values.to_numpy(zero_copy_only=False) for s in queries.column(4)]} if lists else {}
            if label:
                own["label"] = queries.column(queries.num_columns - 1)
            yield from _score_block(queries.column(0).to_numpy(), vectors, k, items, **own)

    return score


def block_candidates(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: str = "dot",
    query_id: str = "id",
    item_id: str = "id",
    query_block: int = QUERY_BLOCK,
    item_block: int = ITEM_BLOCK,
    skip: str | None = None,
    hits: str | None = None,
    label: str | None = None,
) -> tuple[DataFrame, int]:
    """Per query, the best ``k`` items, without those that its list ``skip`` names: (q, i, score, r).

    With ``hits`` instead, only the first of the ``k`` and those that this list names are returned.

    ``label`` names a column of ``queries`` that is added to the rows, which spares a join of whole lists.

    The second value is the number of lists per query left to merge, which is always 1.
    """
    if metric not in ("dot", "cosine"):
        raise ValueError(f"metric must be 'dot' or 'cosine', got {metric!r}")
    (n_queries, _), (n_items, dim) = pair_stats(queries.select("features"), items.select("features"))
    if skip and hits:
        raise ValueError("a search takes either skip or hits")
    spark = queries.sparkSession
    schema = CANDIDATE_SCHEMA + (f", label {queries.schema[label].dataType.simpleString()}" if label else "")
    if n_items == 0 or n_queries == 0:
        return spark.createDataFrame([], schema), 1
    if n_items * (dim * 4 + 16) > BROADCAST_LIMIT_BYTES:
        from shelfrank.operators.lsh import stream_all

        found = stream_all(queries, items, k, metric, query_id, item_id, dim, n_queries, skip, hits)
        found = found.select("q", "i", "score", F.col("rank").alias("r"))
        if label:
            found = found.join(queries.select(F.col(query_id).alias("q"), F.col(label).alias("label")).dropDuplicates(["q"]), "q")
        return found, 1
    # Each task prepares the items once: full blocks at scale, and on small inputs enough to keep every core busy.
    parallel = spark.sparkContext.defaultParallelism
    n_qb = max(1, math.ceil(n_queries / query_block), min(4 * parallel, math.ceil(n_queries / 128)))
    parts = min(n_qb, max(4 * parallel, math.ceil(n_qb / 16)))
    lists = skip or hits
    asked = queries.select(F.col(query_id).cast("bigint").alias("id"), "features", *([F.col(lists).alias("lists")] if lists else []),
                           *([F.col(label).alias("label")] if label else []))
    blocks = _blocks(items, item_id, math.ceil(n_items / item_block))
    rows = items_first(asked, F.pmod(F.xxhash64("id"), F.lit(parts)), parts, blocks)
    rows = rows.select("id", "features", "i_ids", "i_vecs", *(["lists"] if lists else []), *(["label"] if label else []))
    scorer = _scorer(k, metric == "cosine", dim, "skip" if skip else "hits" if hits else None, label is not None)
    return rows.mapInArrow(scorer, schema), 1


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 500,
    metric: str = "dot",
    query_id: str = "id",
    item_id: str = "id",
    out: tuple[str, str] = ("query_id", "neighbor_id"),
    label: str | None = None,
) -> DataFrame:
    """Exact top-k items per query: (out[0], rank, out[1], score), ties to the smaller item id.

    ``label`` names a column of ``queries`` to add.
    """
    found, _ = block_candidates(queries, items, k, metric, query_id, item_id, label=label)
    return found.select(F.col("q").alias(out[0]), F.col("r").alias("rank"), F.col("i").alias(out[1]), "score",
                        *([F.col("label").alias(label)] if label else []))


def rank_candidates(cands: DataFrame, k: int) -> DataFrame:
    """Per-query top-k of (q, i, score) rows by score desc, then item id asc."""
    w = Window.partitionBy("q").orderBy(F.desc("score"), F.asc("i"))
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("q", "rank", "i", "score")


def top_k_excluding(
    queries: DataFrame,
    items: DataFrame,
    excluded_pairs: DataFrame,
    k: int = 500,
    query_id: str = "user_id",
    item_id: str = "book_id",
) -> DataFrame:
    """Exact top-k by inner product, leaving out each query's excluded items.

    Each query carries its excluded items into its task, where they are left out of the
    ranking, so the ranks it emits are final.
    """
    q = _with_lists(queries, items, excluded_pairs, query_id, item_id)
    found, _ = block_candidates(q, items, k, "dot", query_id, item_id, skip="_list")
    return found.select(F.col("q").alias(query_id), F.col("r").alias("rank"), F.col("i").alias(item_id), "score")


def top_k_hits(
    queries: DataFrame,
    items: DataFrame,
    wanted_pairs: DataFrame,
    k: int = 500,
    query_id: str = "user_id",
    item_id: str = "book_id",
) -> DataFrame:
    """The rows of the exact top-k by inner product that ``wanted_pairs`` names, and every list's first row.

    That is all that ranking metrics need. Each query carries its wanted items into its task,
    so the whole lists are never shuffled to meet them.
    """
    q = _with_lists(queries, items, wanted_pairs, query_id, item_id)
    found, _ = block_candidates(q, items, k, "dot", query_id, item_id, hits="_list")
    return found.select(F.col("q").alias(query_id), F.col("r").alias("rank"), F.col("i").alias(item_id), "score")


def _with_lists(queries: DataFrame, items: DataFrame, pairs: DataFrame, query_id: str, item_id: str) -> DataFrame:
    """``queries`` plus ``_list``, the known items that ``pairs`` has for each."""
    item_ids = items.select(F.col(item_id).alias("i"))
    pairs = pairs.select(F.col(query_id).alias("q"), F.col(item_id).alias("i")).distinct().join(item_ids, "i", "left_semi")
    lists = pairs.groupBy(F.col("q").alias(query_id)).agg(F.collect_list("i").alias("_list"))
    return queries.join(lists, query_id, "left").withColumn("_list", F.coalesce("_list", F.array().cast("array<bigint>")))
