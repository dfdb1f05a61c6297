"""Helpers shared by the corpus operators: table reads, the learning split, bounded samples."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.runtime import ship_by_value
from shelfrank.sources.tables import read_table

ship_by_value(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
HASH_RANGE = 1 << 32


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "documents", list(columns) or DOCUMENT_COLUMNS)


def start_lean() -> None:
    """Return memory that earlier tasks of this Python worker have freed to the system.

    Workers live on from stage to stage, and allocators keep what a stage needed at its
    peak. Without this, a job of several stages adds up the peaks of all of them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_key() -> Column:
    """Tells rows apart by id and text, so that null and repeated ids are judged on their own text."""
    return F.xxhash64("doc_id", "text")


def sample_texts(df: DataFrame, group_col: str, per_group: int, max_bytes: int) -> dict[object, list[str]]:
    """At most ``per_group`` distinct texts of each group, for fitting a model on the driver.

    The hash of a text decides whether it is taken, so the sample does not depend on
    partitioning and repeats of a text count once. Texts above ``max_bytes`` are taken
    only where a group has too few others, and then by their first ``max_bytes / 4``
    characters, which bounds the sample by ``groups * per_group * max_bytes``.
    """
    usable = df.where(F.col(group_col).isNotNull() & F.col("text").isNotNull())
    fits = F.octet_length("text") <= max_bytes
    sizes = {r[0]: (r[1], r[2]) for r in usable.groupBy(group_col).agg(F.count_if(fits), F.count_if(~fits)).collect()}
    if not sizes:
        return {}

    def share(wanted: dict[object, float]) -> Column:
        return F.create_map(*[F.lit(x) for g, part in wanted.items() for x in (g, float(min(1.0, part)))])[F.col(group_col)]

    of_short = share({g: 1.5 * per_group / max(short, 1) for g, (short, _) in sizes.items()})
    of_long = share({g: 1.5 * max(per_group - short, 0) / max(long, 1) for g, (short, long) in sizes.items()})
    draw = F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE))
    taken = usable.where(draw < F.when(fits, of_short).otherwise(of_long) * HASH_RANGE)
    excerpt = F.when(fits, F.col("text")).otherwise(F.substring("text", 1, max_bytes // 4))
    return collect_texts(taken.withColumn("text", excerpt), group_col, per_group, max_bytes)


def collect_texts(df: DataFrame, group_col: str, per_group: int, max_bytes: int) -> dict[object, list[str]]:
    """The distinct texts of a small table, at most ``per_group`` of each group, in the order of their hashes."""
    rows = (
        df.where(F.octet_length("text") <= max_bytes)
        .groupBy(group_col, F.xxhash64("text").alias("draw"))
        .agg(F.min("text").alias("text"))
        .collect()
    )
    sample: dict[object, list[str]] = {g: [] for g in sorted({r[0] for r in rows}, key=str)}
    for row in sorted(rows, key=lambda r: r["draw"]):
        if len(sample[row[0]]) < per_group:
            sample[row[0]].append(row["text"])
    return sample
