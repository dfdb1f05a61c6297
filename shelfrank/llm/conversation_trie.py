"""Prefix trie of conversations by fixed-length block hashing.

Conversations that start with the same turns share a path of the trie, as a prefix cache
would share their computed state. Each conversation is cut into blocks of a few turns, and
one digest stands for everything up to the end of a block. Conversations are grouped by
these digests first, so copies meet once per block and not once per turn. Only where blocks
with the same start part ways are their turns compared one by one; a block without
siblings is a plain chain of turns.

Sums over a subtree need no walk through the tree. Each node belongs to its smallest
conversation, and a conversation owns the end of its path. What it saves and whether it
ends in a leaf is thus one number per conversation, which is summed over the members
of a node like their count.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.runtime import ship_by_value, work_dir
from shelfrank.sources.tables import write_table

ship_by_value(__name__)

BLOCK_TURNS = 4
#: Digest of the empty conversation.
ROOT = bytes(16)
#: Ids that end at one node are joined in pieces of this range of ids.
ID_RANGE = 1 << 16
#: At most this many parents can be so frequent that they are looked up in a broadcast table.
MAX_FREQUENT = 100_000
MIN_FREQUENT = 10_000
OUT_ROWS = 10_000

BLOCK_SCHEMA = """conv_id BIGINT, parent BINARY, digest BINARY, turns ARRAY<BINARY>, chars ARRAY<BIGINT>, first_turn BIGINT,
chars_before BIGINT, is_last BOOLEAN"""


def _block_cutter(block_turns: int):
    """Arrow task code over turns (conv_id, digest, n_chars) in the order of conversations."""

    def cut(batches):
        rows: list[tuple] = []
        conv, parent, turns, chars, depth, before = None, ROOT, [], [], 0, 0

        def close(is_last: bool):
            nonlocal parent, turns, chars, depth, before
            digest = hashlib.md5(parent + b"".join(turns)).digest()
            rows.append((conv, parent, digest, turns, chars, depth + 1, before, is_last))
            parent, depth, before, turns, chars = digest, depth + len(turns), before + sum(chars), [], []

        def batch():
            names = ["conv_id", "parent", "digest", "turns", "chars", "first_turn", "chars_before", "is_last"]
            types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.bool_()]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for rows_in in batches:
            for conv_id, digest, n_chars in zip(*(column.to_pylist() for column in rows_in.columns)):
                if conv_id != conv:
                    if turns:
                        close(True)
                    conv, parent, depth, before = conv_id, ROOT, 0, 0
                elif len(turns) == block_turns:
                    close(False)
                turns.append(digest)
                chars.append(n_chars)
            if len(rows) >= OUT_ROWS:
                yield batch()
        if turns:
            close(True)
        if rows:
            yield batch()

    return cut


def _hash_ids(batches):
    """Arrow task code over (id, piece), pieces in order: SHA-256 of each id's pieces joined by commas."""
    node, state, done = None, None, []
    for rows in batches:
        for next_node, piece in zip(*(column.to_pylist() for column in rows.columns)):
            if next_node == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = next_node, hashlib.sha256()
            state.update(piece.encode())
        if len(done) >= OUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["id", "ends_sha256"])
            done = []
    if node is not None:
        done.append((node, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["id", "ends_sha256"])


def _prefix(n_turns: Column) -> Column:
    """Digest of everything up to the ``n_turns``-th turn of a block."""
    whole = F.aggregate(F.slice("turns", F.lit(1), n_turns), F.col("parent"), lambda joined, turn: F.concat(joined, turn))
    return F.when(n_turns == 0, F.col("parent")).when(n_turns == F.size("turns"), F.col("digest")).otherwise(F.unhex(F.md5(whole)))


def _over_nodes(steps: DataFrame, keys: list[str], **sums: Column) -> DataFrame:
    """One row per node from rows per block and turn; only blocks with siblings need grouping."""
    alone = steps.where("alone").select(*keys, *sums)
    return alone.unionByName(steps.where("NOT alone").groupBy(*keys).agg(*[total.alias(name) for name, total in sums.items()]))


def _with_parent_conv(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Add ``parent_conv_id``. Parents with very many children are few, whatever the size of the table."""
    parents = nodes.where("n_children > 0").select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = max(MIN_FREQUENT, n_nodes // MAX_FREQUENT)
    frequent = F.broadcast(parents.where(F.col("n_children") > limit).drop("n_children"))
    others = parents.where(F.col("n_children") <= limit).drop("n_children")
    below = nodes.where("parent_id IS NOT NULL")
    top = nodes.where("parent_id IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    common = below.join(frequent, "parent_id")
    rare = below.join(frequent, "parent_id", "left_anti").join(others, "parent_id")
    return common.unionByName(rare).unionByName(top)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of ``turns (conv_id, turn, role, text)``, one row per node.

    A node stands for a distinct sequence of (role, text), the root for the empty one. Its
    members are the conversations that start with that sequence. Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, the parent's (null for the root);
    ``n_convs`` and ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, the characters that need not be read again, summed over the subtree
    as (n_convs - 1) times the length of a node's last text; ``ends_sha256``, the SHA-256 of
    the ids that end at the node, ascending and joined by commas.

    ``conversations (conv_id)`` may name conversations without turns, which end at the root.
    Turns are ordered by ``turn``, null first, ties by role and text. A null role or text
    counts as empty. Turns without a ``conv_id`` are left out; other columns are ignored.
    Without any conversation there are no nodes.
    """
    if block_turns < 1:
        raise ValueError("a block needs at least one turn")
    spark = turns.sparkSession
    folder = work_dir(spark, "trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Texts are hashed where they are read; only digests and lengths are shuffled.
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("bigint").alias("n_chars"),
    )
    ordered = hashed.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    blocks = write_table(ordered.select("conv_id", "digest", "n_chars").mapInArrow(_block_cutter(block_turns), BLOCK_SCHEMA), f"{folder}/blocks")

    total = F.col("chars_before") + F.aggregate("chars", F.lit(0).cast("bigint"), lambda a, b: a + b)
    ends = blocks.where("is_last").select("conv_id", F.col("digest").alias("end_id"), total.alias("total"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(ROOT).alias("end_id"), F.lit(0).cast("bigint").alias("total")))
    ends = write_table(ends, f"{folder}/ends")

    # Blocks first: one row per distinct block, however many conversations pass through it.
    block = ["parent", "digest", "turns", "chars", "first_turn", "chars_before"]
    groups = blocks.groupBy(*block).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    groups = write_table(groups, f"{folder}/groups")
    only = groups.groupBy("parent").agg(F.min("digest").alias("digest"), F.max("digest").alias("_last")).where("digest = _last")
    groups = groups.join(only.select("digest", F.lit(True).alias("_only")), "digest", "left").withColumn("alone", F.col("_only").isNotNull())
    # Then single turns.
    steps = groups.select("*", F.posexplode("chars").alias("_at", "n_chars"))
    before = F.col("chars_before") + F.aggregate(F.slice("chars", F.lit(1), F.col("_at")), F.lit(0).cast("bigint"), lambda a, b: a + b)
    steps = write_table(steps.select(
        "digest", "alone", "n_convs", "conv_id", _prefix(F.col("_at") + 1).alias("id"), _prefix(F.col("_at")).alias("parent_id"),
        (F.col("first_turn") + F.col("_at")).alias("depth"), before.alias("chars_before"),
    ), f"{folder}/steps")
    nodes = _over_nodes(steps, ["id", "parent_id", "depth", "chars_before"], n_convs=F.sum("n_convs"), conv_id=F.min("conv_id"))
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("id"), F.lit(None).cast("binary").alias("parent_id"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(0).cast("bigint").alias("chars_before"), "n_convs", "conv_id",
    )
    nodes = write_table(nodes.unionByName(root), f"{folder}/nodes")
    children = nodes.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = write_table(nodes.join(children, "id", "left").fillna(0, ["n_children"]), f"{folder}/counted")

    # A conversation that owns nodes pays for them itself; up to there, and if it owns none, its text is saved.
    owned = nodes.groupBy("conv_id").agg(F.min("chars_before").alias("start"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    weights = ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("start", "total").alias("saved"), F.coalesce("leaf", F.lit(0)).cast("bigint").alias("leaves"))
    weights = write_table(weights, f"{folder}/weights")
    by_block = blocks.select("conv_id", "digest").join(weights, "conv_id").groupBy("digest").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    sums = _over_nodes(steps.select("digest", "alone", "id").join(by_block, "digest"), ["id"], saved=F.sum("saved"), leaves=F.sum("leaves"))
    sums = sums.unionByName(weights.agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")).select(F.lit(ROOT).alias("id"), "saved", "leaves"))

    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy(F.col("end_id").alias("id"), F.floor(F.col("conv_id") / ID_RANGE).alias("_range")).agg(piece.alias("piece"))
    hashes = pieces.repartition("id").sortWithinPartitions("id", "_range").select("id", "piece").mapInArrow(_hash_ids, "id BINARY, ends_sha256 STRING")

    saved = F.col("saved") - (F.col("n_convs") - 1) * F.col("chars_before") - F.col("start")
    full = _with_parent_conv(nodes, nodes.count()).join(sums, "id").join(owned.select("conv_id", "start"), "conv_id").join(hashes, "id", "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
