"""Parquet scans of the shelf tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Scans select only the
columns a job needs so that Catalyst prunes the read schema at the file level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHELF_COLUMNS = ["user_id", "book_id", "is_read", "rating", "is_reviewed", "updated_at", "loaded_at"]


def table_path(base_dir: str, name: str) -> str:
    return base_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def shelf_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shelf log with its seven columns in their declared order."""
    return read_table(spark, base_dir, "shelf_interactions", SHELF_COLUMNS)


def reader_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reader_vectors", ["user_id", "features"])


def title_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_vectors", ["book_id", "features"])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``mode`` is Spark's save mode: the default refuses to replace existing output,
    ``overwrite`` replaces it. ``partition_by`` writes one folder per value, so later
    reads that filter on those columns skip the other folders.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
