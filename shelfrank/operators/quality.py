"""Data-quality reports over the shelf log, the id maps and the factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.tables import SHELF_COLUMNS


def dataset_summary(log: DataFrame) -> DataFrame:
    """Readers, books, rows, reads, ratings and reviews of the log as stored."""
    return log.agg(
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("book_id").alias("n_books"),
        F.count(F.lit(1)).alias("n_interactions"),
        F.count(F.when(F.col("is_read") == 1, 1)).alias("n_reads"),
        F.count(F.when(F.col("rating") != 0, 1)).alias("n_ratings"),
        F.count(F.when(F.col("is_reviewed") == 1, 1)).alias("n_reviews"),
    )


def validate_rows(log: DataFrame) -> DataFrame:
    """Every row with ``failed`` (names of failed range checks, in a fixed order) and ``valid``."""
    checks = [
        ("is_read", F.col("is_read").isNull() | ~F.col("is_read").isin(0, 1)),
        ("rating", F.col("rating").isNull() | ~F.col("rating").between(0, 5)),
        ("is_reviewed", F.col("is_reviewed").isNull() | ~F.col("is_reviewed").isin(0, 1)),
        ("updated_at", F.col("updated_at").isNull()),
    ]
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return log.select(*SHELF_COLUMNS, failed.alias("failed")).withColumn("valid", F.size("failed") == 0)


def write_validated(log: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to a clean table and failing rows, with their checks, to a quarantine."""
    checked = validate_rows(log)
    checked.filter("valid").select(*SHELF_COLUMNS).write.mode("overwrite").parquet(clean_path)
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return checked


def check_references(log: DataFrame, reader_map: DataFrame, title_map: DataFrame) -> DataFrame:
    """Ids used by shelf rows that have no entry in the id maps, with their row counts.

    Rows are counted per id first (a partial aggregate before the shuffle), so the
    anti join only sees one row per distinct id and a hot id is never a skewed key.
    """
    users = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    users = users.join(reader_map.select(F.col("user_id_csv").alias("user_id")), "user_id", "left_anti")
    books = log.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_rows"))
    books = books.join(title_map.select(F.col("book_id_csv").alias("book_id")), "book_id", "left_anti")
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n_rows").unionByName(
        books.select(F.lit("book").alias("kind"), F.col("book_id").alias("id"), "n_rows")
    )


def vector_table_report(vectors: DataFrame, table_name: str) -> DataFrame:
    """Rows, the most common vector length, rows of other lengths, zero vectors, null elements."""
    v = vectors.select(
        F.size("features").alias("_len"),
        F.forall("features", lambda x: x == 0).alias("_zero"),
        F.size(F.filter("features", lambda x: x.isNull())).alias("_nulls"),
    )
    per_len = v.groupBy("_len").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_zero"), 1)).alias("_z"),
        F.sum("_nulls").alias("_nn"),
    )
    # per_len has one row per distinct length: a handful of rows.
    w_all = Window.partitionBy()
    best = F.row_number().over(Window.partitionBy().orderBy(F.desc("_n"), F.asc("_len")))
    ranked = per_len.select(
        "_len",
        "_n",
        best.alias("_r"),
        F.sum("_n").over(w_all).alias("n_rows"),
        F.sum("_z").over(w_all).alias("n_zero"),
        F.sum("_nn").over(w_all).alias("n_null_elements"),
    )
    # An empty table still gets its row.
    one_row = vectors.sparkSession.range(1).select(F.lit(1).alias("_r"))
    counts = ["n_rows", "_n", "n_zero", "n_null_elements"]
    return one_row.join(ranked, "_r", "left").fillna(0, subset=counts).select(
        F.lit(table_name).alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.col("_len").cast("int").alias("dimension"),
        (F.col("n_rows") - F.col("_n")).cast("bigint").alias("n_other_length"),
        F.col("n_zero").cast("bigint"),
        F.coalesce(F.col("n_null_elements"), F.lit(0)).cast("bigint").alias("n_null_elements"),
    )


def vector_dimension(reader_vectors: DataFrame, title_vectors: DataFrame) -> DataFrame:
    return vector_table_report(reader_vectors, "reader_vectors").unionByName(
        vector_table_report(title_vectors, "title_vectors")
    )


DATASET_SUMMARY_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books, count(*) AS n_interactions,
       count(*) FILTER (WHERE is_read = 1) AS n_reads, count(*) FILTER (WHERE rating <> 0) AS n_ratings,
       count(*) FILTER (WHERE is_reviewed = 1) AS n_reviews
FROM shelf_interactions
"""

VALIDATE_SHELF_ROWS_SQL = """
SELECT *, len(failed) = 0 AS valid FROM (
  SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, loaded_at,
         list_filter([CASE WHEN is_read IS NULL OR is_read NOT IN (0, 1) THEN 'is_read' END,
                      CASE WHEN rating IS NULL OR rating NOT BETWEEN 0 AND 5 THEN 'rating' END,
                      CASE WHEN is_reviewed IS NULL OR is_reviewed NOT IN (0, 1) THEN 'is_reviewed' END,
                      CASE WHEN updated_at IS NULL THEN 'updated_at' END], lambda x: x IS NOT NULL) AS failed
  FROM shelf_interactions)
"""

CHECK_SHELF_REFERENCES_SQL = """
SELECT 'user' AS kind, user_id AS id, count(*) AS n_rows FROM shelf_interactions
WHERE user_id NOT IN (SELECT user_id_csv FROM reader_map) GROUP BY user_id
UNION ALL
SELECT 'book' AS kind, book_id AS id, count(*) AS n_rows FROM shelf_interactions
WHERE book_id NOT IN (SELECT book_id_csv FROM title_map) GROUP BY book_id
"""


def _vector_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           (SELECT len(features) FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::INT AS dimension,
           count(*) FILTER (WHERE len(features) <> (SELECT len(features) FROM {table} GROUP BY 1
                                                     ORDER BY count(*) DESC, 1 LIMIT 1)) AS n_other_length,
           count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda x: x = 0))) AS n_zero,
           coalesce(sum(len(list_filter(features, lambda x: x IS NULL))), 0)::BIGINT AS n_null_elements
    FROM {table}"""


VECTOR_DIMENSION_SQL = _vector_sql("reader_vectors") + " UNION ALL " + _vector_sql("title_vectors")
