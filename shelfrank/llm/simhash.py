"""Near-duplicate groups by SimHash and a Gray-order hierarchical index.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a text's word
shingles. Two fingerprints that differ in at most ``distance`` bits agree on one of
``distance + 1`` bit blocks, so distinct fingerprints meet in one bucket per block.
Inside a bucket they are sorted by Gray rank, which puts fingerprints with shared bit
patterns side by side. Runs of neighbours form nodes that keep the bits all members
share; runs of nodes form upper nodes. Comparing two nodes counts the shared bits in
which they differ: above the distance, the whole pair of groups is pruned, and where
even the differing bits within both groups stay below it, the groups are linked as one.

Only a spanning forest leaves a bucket, never its pairs. A crowded bucket is dealt into
parts that meet pairwise in separate cells, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import document_key, read_documents, start_lean
from shelfrank.llm.components import connected_components
from shelfrank.runtime import checkpoint_dir, ship_by_value, work_dir
from shelfrank.sources.tables import write_table

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
FAN_OUT = 8
#: Distinct fingerprints that one cell of a bucket holds from each of its two parts.
PART_SIZE = 20_000
#: Node pairs compared at once.
PAIR_CHUNK = 1 << 18
HASH_CHUNK = 1 << 16
#: Rows a task gathers before it links the buckets that are complete.
ROWS_HELD = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the XXH64 hashes of the lower-cased text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.r_[0, after[:-1]][: len(words) - shingle_words + 1]
    ends = after[shingle_words - 1 :] - 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, len(begins), HASH_CHUNK):
        spans = zip(begins[low : low + HASH_CHUNK].tolist(), ends[low : low + HASH_CHUNK].tolist())
        hashes = np.array([digest(joined[b:e], HASH_SEED) for b, e in spans], np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begins)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the fingerprint as a signed 64-bit number; zero for texts without words."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start_lean()
        for texts in batches:
            prints = [text_fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return docs.withColumn("simhash", simhash(F.col("text").cast("binary")))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        parent[nodes] = parent[up]
        nodes = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_buckets(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest over fingerprints of one bucket within ``distance`` bits."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    order = np.lexsort((rank, bucket))
    bucket, prints = bucket[order], prints[order]
    # Each level: bucket, bits set in all members, bits set in any, first child, end of children, first leaf.
    at = np.arange(len(prints))
    levels = [(bucket, prints, prints, at, at + 1, at)]
    while True:
        group, every, some, _, _, leaf = levels[-1]
        opens = np.r_[True, group[1:] != group[:-1]]
        begin = np.flatnonzero(opens)
        if len(begin) == len(group):
            break
        position = np.arange(len(group)) - begin[np.cumsum(opens) - 1]
        first = np.flatnonzero(position % FAN_OUT == 0)
        shared, spread = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
        levels.append((group[first], shared, spread, first, np.r_[first[1:], len(group)], leaf[first]))

    parent = np.arange(len(prints))
    tops = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, tops, tops)]
    steps = np.arange(FAN_OUT)
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIR_CHUNK:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        _, every, some, first, end, leaf = levels[level]
        apart = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = np.bitwise_count(apart) <= distance
        a, b = a[near], b[near]
        within = np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b])) <= distance
        _unite(parent, leaf[a[within]], leaf[b[within]])
        if level == 0:
            continue
        alone = a[within & (a == b)]
        stop = np.r_[leaf[1:], len(prints)][alone]
        count = stop - leaf[alone]
        members = np.repeat(leaf[alone] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        _unite(parent, np.repeat(leaf[alone], count), members)
        a, b = a[~within], b[~within]
        left = np.repeat(first[a][:, None] + steps, FAN_OUT, 1).ravel()
        right = np.tile(first[b][:, None] + steps, FAN_OUT).ravel()
        same = np.repeat(a == b, FAN_OUT**2)
        real = (left < np.repeat(end[a], FAN_OUT**2)) & (right < np.repeat(end[b], FAN_OUT**2)) & (~same | (left <= right))
        waiting.append((level - 1, left[real], right[real]))
    root = _roots(parent, np.arange(len(prints)))
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, part_size: int = PART_SIZE) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``simhash`` values within ``distance`` bits."""
    if not 0 <= distance < 32:
        raise ValueError(f"distance must lie between 0 and 31, not {distance}")
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    blocks = F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("simhash", 64 - high), 64 - high + low).alias("bits"))
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        ]
    )
    placed = prints.select("simhash", F.explode(blocks).alias("k")).select("simhash", "k.block", "k.bits")
    crowded = (
        placed.groupBy("block", "bits").count().where(F.col("count") > part_size)
        .select("block", "bits", F.ceil(F.col("count") / part_size).cast("int").alias("parts"))
    )
    # A member of part p goes to the cells {p, 0}, {p, 1}, ...: any two members share one.
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(part, j) * F.col("parts") + F.greatest(part, j))
    )
    dealt = placed.join(crowded, ["block", "bits"], "left").select("simhash", "block", "bits", F.explode(cells).alias("cell"))
    keys = ["block", "bits", "cell"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bucket_starts(table: pa.Table) -> np.ndarray:
            values = [table[k].to_numpy() for k in keys]
            return np.r_[True, np.logical_or.reduce([v[1:] != v[:-1] for v in values])]

        def linked(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            a, b = link_buckets(np.cumsum(starts), table["simhash"].to_numpy().view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS_HELD:
                continue
            table = pa.Table.from_batches(held)
            starts = bucket_starts(table)
            whole = int(np.flatnonzero(starts)[-1])
            if whole:
                yield linked(table.slice(0, whole), starts[:whole])
                held = table.slice(whole).to_batches()
        table = pa.Table.from_batches(held) if held else None
        if table:
            yield linked(table, bucket_starts(table))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a BIGINT, b BIGINT")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every row's ``doc_id``, ``simhash``, ``component_id`` and ``root``, with the columns named in ``carry``.

    Rows are in one component when a chain of fingerprints, each within ``distance``
    bits of the next, joins them. ``component_id`` is the smallest ``doc_id`` of the
    component, null when it has none; ``root`` is one of its fingerprints, the same for
    all rows. Null and wordless texts have fingerprint zero and link like any other.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs.select("doc_id", "text", *carry), shingle_words).drop("text").checkpoint()
    classes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(classes, distance))
    rooted = classes.join(roots, classes["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(lowest, "root").select("simhash", "component_id", "root")
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id", "root", *carry)


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Of each group of near duplicates, keep the row with the smallest ``doc_id``; repeated rows count once."""
    keyed = docs.withColumn("_key", document_key())
    groups = near_duplicate_groups(keyed, shingle_words, distance, carry=("_key",)).select("doc_id", "root", "_key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = groups.groupBy("root").agg(first.alias("_key")).select("_key", F.lit(True).alias("is_kept"))
    rows = groups.groupBy("_key").count().join(kept, "_key", "left")
    # Far fewer rows go than stay. As written tables of known size, the keys of the exceptions
    # are broadcast where they are few, and then no text is shuffled.
    folder = work_dir(docs.sparkSession, "near-duplicates")
    dropped = write_table(rows.where("is_kept IS NULL").select("_key"), f"{folder}/dropped")
    repeated = write_table(rows.where("is_kept AND count > 1").select("_key"), f"{folder}/repeated")
    remaining = keyed.join(dropped, "_key", "left_anti")
    once = remaining.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return remaining.join(repeated, "_key", "left_anti").unionByName(once).drop("_key")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_documents(spark, base_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
