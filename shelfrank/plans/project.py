"""The whole recommender in one run: split, train, publish, then test and search the new model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import lsh, retrieval, scoring
from shelfrank.plans import search, splitting, training
from shelfrank.runtime import work_dir
from shelfrank.sources.tables import SHELF_COLUMNS, table_path

REPORT_SCHEMA = ("n_scored BIGINT, rmse DOUBLE, n_users BIGINT, precision_at_500 DOUBLE, map DOUBLE, "
                 "ann_recall DOUBLE, ann_precision_at_500 DOUBLE, ann_map DOUBLE")


def run_report_job(spark: SparkSession, test_path: str, vectors_dir: str, k: int = search.K) -> DataFrame:
    """One row on a published model: rating error, and ranking quality of exact and approximate lists."""
    rv, tv = (spark.read.parquet(f"{vectors_dir.rstrip('/')}/{name}") for name in ("reader_vectors", "title_vectors"))
    test = scoring.known_rows(spark.read.parquet(test_path).select(*SHELF_COLUMNS), rv, tv).persist()
    rated = scoring.score_pairs(test, rv, tv).filter(F.col("rating").isNotNull())
    error = rated.agg(F.count(F.lit(1)), F.sqrt(F.avg(F.pow(F.col("rating").cast("double") - F.col("prediction"), 2)))).first()
    readers = rv.join(test.select("user_id").distinct(), "user_id", "left_semi")
    exact = retrieval.recommend(readers, tv, k).persist()
    found = lsh.ann_recommend(readers, tv, k).persist()
    full, near = (search.list_quality(lists, exact, test, k) for lists in (exact, found))
    for table in (test, exact, found):
        table.unpersist()
    row = (*error, full["n_users"], full["precision_at_500"], full["map"], near["recall"], near["precision_at_500"], near["map"])
    return spark.createDataFrame([row], REPORT_SCHEMA)


def train_evaluate_and_search(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "project")
    split = splitting.run_split_job(spark, table_path(base_dir, "shelf_interactions"), out + "/split")
    training.run_train_job(spark, split["train"], split["validation"], split["test"], out + "/model")
    training.run_export_job(spark, out + "/model", out + "/published")
    return run_report_job(spark, split["test"], out + "/published")
