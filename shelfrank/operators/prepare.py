"""Training-input preparation over the final split.

The training job keeps only readers that are evaluated (they appear in validation or
test), only rated rows (rating not null and not 0), one row per distinct
(user_id, book_id, rating), and then a keyed 60% subsample of those triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.draws import duckdb_draw, keyed_draw
from shelfrank.operators.split import SPLIT_INTERACTIONS_SQL, SPLIT_SEED
from shelfrank.sources.tables import SHELF_COLUMNS


def holdout_readers(split_rows: DataFrame) -> DataFrame:
    """Distinct readers of the validation and test rows."""
    return split_rows.filter(F.col("split").isin("validation", "test")).select("user_id").distinct()


def restrict_to_readers(rows: DataFrame, readers: DataFrame) -> DataFrame:
    """Rows whose reader is in ``readers`` (a left semi join; no row is repeated)."""
    return rows.join(readers, "user_id", "left_semi")


def restrict_train_to_holdout_readers(split_rows: DataFrame) -> DataFrame:
    train = split_rows.filter(F.col("split") == "train").select(*SHELF_COLUMNS)
    return restrict_to_readers(train, holdout_readers(split_rows))


def rated_only(rows: DataFrame) -> DataFrame:
    """Rows with a rating other than 0; a null rating is dropped as well."""
    return rows.filter(F.col("rating") != 0)


def distinct_rated_triples(split_rows: DataFrame) -> DataFrame:
    train = split_rows.filter(F.col("split") == "train")
    return rated_only(train).select("user_id", "book_id", "rating").distinct()


def subsample_rows(rows: DataFrame, fraction: float = 0.6, seed: int = SPLIT_SEED) -> DataFrame:
    """Keyed subsample on (user_id, book_id): all ratings of a pair go together."""
    return rows.filter(keyed_draw("subsample", seed, "user_id", "book_id") < F.lit(fraction))


def prepare_training_rows(split_rows: DataFrame, fraction: float = 0.6, seed: int = SPLIT_SEED) -> DataFrame:
    """Rated, distinct training triples of evaluated readers, then the keyed subsample."""
    train = split_rows.filter((F.col("split") == "train") & (F.col("rating") != 0))
    # Subsample first: it is a per-row filter, so it shrinks the input of the shuffles.
    train = subsample_rows(train, fraction, seed)
    triples = train.select("user_id", "book_id", "rating").distinct()
    return restrict_to_readers(triples, holdout_readers(split_rows))


def sample_readers(rows: DataFrame, fraction: float = 0.01, seed: int = SPLIT_SEED) -> DataFrame:
    """Keyed Bernoulli sample of the distinct readers of ``rows``."""
    fraction = validate_fraction(fraction)
    # The draw depends on the reader alone, so filtering first shrinks the distinct's shuffle.
    return rows.filter(keyed_draw("sample", seed, "user_id") < F.lit(fraction)).select("user_id").distinct()


def sample_test_readers(split_rows: DataFrame, fraction: float = 0.01, seed: int = SPLIT_SEED) -> DataFrame:
    return sample_readers(split_rows.filter(F.col("split") == "test"), fraction, seed)


def validate_fraction(value) -> float:
    """Accept a number or numeric text in [0, 1]; anything else is an error."""
    fraction = float(value)
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {value!r}")
    return fraction


def cold_start_holdout_rows(split_rows: DataFrame) -> DataFrame:
    """Held-out rows whose reader or book has no training row, with the reason."""
    train = split_rows.filter(F.col("split") == "train")
    train_users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    train_books = train.select("book_id").distinct().withColumn("_b", F.lit(True))
    held = split_rows.filter(F.col("split") != "train")
    tagged = held.join(train_users, "user_id", "left").join(train_books, "book_id", "left")
    missing_u = F.col("_u").isNull()
    missing_b = F.col("_b").isNull()
    reason = F.when(missing_u & missing_b, "both").when(missing_u, "user").otherwise("book")
    return tagged.filter(missing_u | missing_b).select(*SHELF_COLUMNS, "split", reason.alias("reason"))


_SPLIT = f"({SPLIT_INTERACTIONS_SQL})"

HOLDOUT_READERS_SQL = f"SELECT DISTINCT user_id FROM {_SPLIT} s WHERE split IN ('validation', 'test')"

RESTRICT_TRAIN_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, loaded_at FROM {_SPLIT} s
WHERE split = 'train' AND user_id IN ({HOLDOUT_READERS_SQL})
"""

DISTINCT_RATED_TRIPLES_SQL = f"""
SELECT DISTINCT user_id, book_id, rating FROM {_SPLIT} s WHERE split = 'train' AND rating <> 0
"""

PREPARE_TRAINING_ROWS_SQL = f"""
SELECT user_id, book_id, rating FROM ({DISTINCT_RATED_TRIPLES_SQL}) t
WHERE user_id IN ({HOLDOUT_READERS_SQL}) AND {duckdb_draw('subsample', SPLIT_SEED, 'user_id', 'book_id')} < 0.6
"""

SAMPLE_TEST_READERS_SQL = f"""
SELECT user_id FROM (SELECT DISTINCT user_id FROM {_SPLIT} s WHERE split = 'test') t
WHERE {duckdb_draw('sample', SPLIT_SEED, 'user_id')} < 0.01
"""

COLD_START_HOLDOUT_ROWS_SQL = f"""
WITH s AS {_SPLIT},
tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
tb AS (SELECT DISTINCT book_id FROM s WHERE split = 'train')
SELECT s.user_id, s.book_id, is_read, rating, is_reviewed, updated_at, loaded_at, split,
       CASE WHEN tu.user_id IS NULL AND tb.book_id IS NULL THEN 'both'
            WHEN tu.user_id IS NULL THEN 'user' ELSE 'book' END AS reason
FROM s LEFT JOIN tu ON s.user_id = tu.user_id LEFT JOIN tb ON s.book_id = tb.book_id
WHERE split <> 'train' AND (tu.user_id IS NULL OR tb.book_id IS NULL)
"""
