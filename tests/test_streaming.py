"""Streaming jobs over a landing folder the test fills in two steps (a stop and a restart)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.operators import split
from shelfrank.sources.tables import  shelf_log
from shelfrank.streaming import jobs


def _land_in_two_steps(spark, df, order_col, landing, run, n=4):
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    for step in (range(0, n // 2), range(n // 2, n)):
        for s in step:
            part = ranked.filter(F.col("_slice") == s + 1)
            part.drop(*[c for c in part.columns if c.startswith("_")]).coalesce(1).write.mode("append").parquet(landing)
        run()


@pytest.fixture()
def log(spark, small_dir):
    return shelf_log(spark, small_dir)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_drops_repeats_across_batches(spark, log, tmp_out):
    landing = tmp_out + "/landing"
    # Deliver every row twice, the second copy in a later file.
    doubled = log.unionByName(log)
    _land_in_two_steps(spark, doubled, "loaded_at", landing,
                       lambda: jobs.run_ingest(jobs.shelf_stream(spark, landing, 1), tmp_out + "/out", tmp_out + "/ckpt"))
    got = jobs.read_ingested(spark, tmp_out + "/out")
    assert _same(got, log.distinct())


def test_ingest_accepts_a_first_file_without_rows(spark, log, tmp_out):
    landing = tmp_out + "/landing"
    for rows in (log.limit(0), log):
        rows.coalesce(1).write.mode("append").parquet(landing)
        jobs.run_ingest(jobs.shelf_stream(spark, landing, 1), tmp_out + "/out", tmp_out + "/ckpt")
    assert _same(jobs.read_ingested(spark, tmp_out + "/out"), log.distinct())


def test_ingest_loses_nothing_when_files_land_out_of_order(spark, log, tmp_out):
    landing = tmp_out + "/landing"
    # Newest rows land first and every row arrives twice.
    doubled = log.unionByName(log).withColumn("_newest_first", -F.unix_micros("loaded_at"))
    _land_in_two_steps(spark, doubled, "_newest_first", landing,
                       lambda: jobs.run_ingest(jobs.shelf_stream(spark, landing, 1), tmp_out + "/out", tmp_out + "/ckpt"))
    assert _same(jobs.read_ingested(spark, tmp_out + "/out"), log.distinct())
