"""The split job and the reports built on the final split."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import prepare, split
from shelfrank.runtime import work_dir
from shelfrank.sources.tables import SHELF_COLUMNS, shelf_log


def run_split_job(spark: SparkSession, input_path: str, output_dir: str, seed: int = split.SPLIT_SEED) -> dict[str, str]:
    """Split the shelf log at ``input_path`` and write train, validation and test tables.

    All rows are written in one pass, partitioned by split value, so the log is read
    and numbered once; each split is then its own folder ``<output_dir>/split=<name>``.
    A rerun overwrites the earlier output.
    """
    log = spark.read.parquet(input_path).select(*SHELF_COLUMNS)
    split.split_interactions(log, seed=seed).write.mode("overwrite").partitionBy("split").parquet(output_dir)
    return {name: f"{output_dir.rstrip('/')}/split={name}" for name in split.SPLITS}


def read_split(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The three split tables as one DataFrame with a ``split`` column."""
    frames = [spark.read.parquet(p).select(*SHELF_COLUMNS).withColumn("split", F.lit(name)) for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def final_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.split_interactions(shelf_log(spark, base_dir))


def split_rows(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return final_split(spark, base_dir).filter(F.col("split") == name).select(*SHELF_COLUMNS)


def assign_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.assign_split(shelf_log(spark, base_dir))


def split_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "split")
    run_split_job(spark, base_dir.rstrip("/") + "/shelf_interactions.parquet", out)
    return spark.read.parquet(out).select(*SHELF_COLUMNS, "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.split_summary(final_split(spark, base_dir))


def holdout_readers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.holdout_readers(final_split(spark, base_dir))


def restrict_train_to_holdout_readers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.restrict_train_to_holdout_readers(final_split(spark, base_dir))


def distinct_rated_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.distinct_rated_triples(final_split(spark, base_dir))


def prepare_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.prepare_training_rows(final_split(spark, base_dir))


def sample_test_readers(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    return prepare.sample_test_readers(final_split(spark, base_dir), fraction)


def cold_start_holdout_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.cold_start_holdout_rows(final_split(spark, base_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Split a shelf log into train, validation and test tables.")
    parser.add_argument("input_path")
    parser.add_argument("output_dir")
    parser.add_argument("--seed", type=int, default=split.SPLIT_SEED)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shelfrank-split").getOrCreate()
    for name, path in run_split_job(spark, args.input_path, args.output_dir, args.seed).items():
        print(name, path)


if __name__ == "__main__":
    main()
