"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose size is prime:
it starts at one hash of its name and steps by another, which visits each slot once. The
shards take turns, each claiming its next free slot, until the table is full. All shards
then own the same number of slots, give or take one, and adding or removing a shard moves
few keys besides its own. Placing a document is one hash and one table lookup.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import read_documents

TABLE_SIZE = 65_537
N_SHARDS = 64
#: Files a shard is written in, so that one shard is not one task.
WRITERS_PER_SHARD = 4


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Index of the owning shard for each slot; ``size`` must be prime and at least the number of shards."""
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, and at most one for each slot")
    start = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    owner = np.full(size, -1, np.int32)
    left = size
    while True:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % size
            owner[start[shard]] = shard
            left -= 1
            if not left:
                return owner


def place_documents(docs: DataFrame, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The id decides the place, so a changed text stays on its shard. Rows without an id
    are spread by their text. Repeats of an id share a shard.
    """
    names = [shards[i] for i in fill_table(shards, table_size)]
    # The broadcast side has one short row per slot, whatever the size of the input.
    table = docs.sparkSession.createDataFrame(list(enumerate(names)), "slot INT, shard STRING")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    slotted = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(table_size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot")


def write_shards(placed: DataFrame, path: str, writers_per_shard: int = WRITERS_PER_SHARD) -> DataFrame:
    """Write placed rows as one folder per shard and return the table read back."""
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(writers_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.parquet(path)


def shard_documents(spark: SparkSession, base_dir: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Slot and shard of every document."""
    shards = [f"shard-{i:05d}" for i in range(n_shards)]
    return place_documents(read_documents(spark, base_dir, "doc_id", "text"), shards).select("doc_id", "slot", "shard")
