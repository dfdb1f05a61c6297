"""Running SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
