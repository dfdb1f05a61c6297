"""Train / validation / test split of the shelf log.

``assign_split`` gives every row a keyed 60/20/20 draw on (user_id, book_id).
``split_interactions`` then numbers each reader's rows within validation and within
test (by book_id, then the remaining columns, nulls first) and moves the
even-numbered ones back to train, so a reader with n held-out rows keeps ceil(n/2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.draws import duckdb_draw, keyed_draw
from shelfrank.operators.ordinal import ordinal_by_buckets
from shelfrank.sources.tables import SHELF_COLUMNS

SPLIT_SEED = 20
SPLITS = ("train", "validation", "test")


def assign_split(log: DataFrame, weights=(0.6, 0.2, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Every row plus ``split`` from draw('split', user_id, book_id)."""
    w_train, w_val, _ = weights
    u = keyed_draw("split", seed, "user_id", "book_id")
    split = (
        F.when(u < F.lit(w_train), F.lit("train"))
        .when(u < F.lit(w_train + w_val), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return log.select(*SHELF_COLUMNS, split.alias("split"))


def alternate_holdout(assigned: DataFrame) -> DataFrame:
    """Move the even-numbered rows of each reader's validation and test rows to train."""
    held = assigned.filter(F.col("split") != "train")
    order = [F.col(c).asc_nulls_first() for c in ["book_id", "is_read", "rating", "is_reviewed", "updated_at", "loaded_at"]]
    numbered = ordinal_by_buckets(held, ["split", "user_id"], "book_id", order, "_ord")
    # _ord is 0-based: an odd _ord is an even row number.
    moved = numbered.select(
        *SHELF_COLUMNS,
        F.when(F.col("_ord") % 2 == 1, F.lit("train")).otherwise(F.col("split")).alias("split"),
    )
    return assigned.filter(F.col("split") == "train").unionByName(moved)


def split_interactions(log: DataFrame, weights=(0.6, 0.2, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Final split of every shelf row: keyed draw, then alternate holdout."""
    return alternate_holdout(assign_split(log, weights, seed))


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows, readers, books and share of rows per split value."""
    per = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("book_id").alias("n_books"),
    )
    # ``per`` has one row per split value, so the un-partitioned window is three rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select("split", "n_rows", "n_users", "n_books", (F.col("n_rows") / total).alias("share"))


ASSIGN_SPLIT_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, loaded_at,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, {duckdb_draw('split', SPLIT_SEED, 'user_id', 'book_id')} AS u FROM shelf_interactions)
"""

SPLIT_INTERACTIONS_SQL = f"""
WITH assigned AS ({ASSIGN_SPLIT_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY split, user_id
      ORDER BY book_id, is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST,
               updated_at NULLS FIRST, loaded_at NULLS FIRST) AS rn
  FROM assigned WHERE split <> 'train')
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, loaded_at, split FROM assigned WHERE split = 'train'
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, loaded_at,
       CASE WHEN rn % 2 = 0 THEN 'train' ELSE split END AS split
FROM numbered
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({SPLIT_INTERACTIONS_SQL})
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY split
"""
