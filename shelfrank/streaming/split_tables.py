"""Train, validation and test tables that stay right while the shelf log streams in.

A reader's held-out rows are numbered by book, and every second one goes back to train. A
new row can shift the numbers of all that follow it, so held-out rows may change sides long
after they arrived. Rows drawn for train never do; they are written once. Held-out rows are
kept in buckets of readers, and a micro-batch rewrites only the buckets it brings rows for.

Each bucket has two places. A new version goes to the one not in use, and a small list of
the places in use is committed last. Readers and a replayed micro-batch therefore start
from the last complete state, and old versions don't pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import split
from shelfrank.sources.tables import SHELF_COLUMNS
from shelfrank.streaming import versioned
from shelfrank.streaming.jobs import SHELF_SCHEMA, run_batches

N_BUCKETS = 256
IN_USE_SCHEMA = "bucket INT, place INT, batch BIGINT"


def _in_use(spark: SparkSession, out: str, before: int | None = None) -> dict[int, tuple[int, int]]:
    """Place and micro-batch of each bucket's current version; at most one entry per bucket."""
    table = versioned.read_current(spark, f"{out}/in_use", before)
    return {} if table is None else {r["bucket"]: (r["place"], r["batch"]) for r in table.collect()}


def _held_rows(spark: SparkSession, out: str, in_use: dict[int, tuple[int, int]]) -> DataFrame:
    """Current held-out rows of the given buckets with their ``split``; other buckets are not read."""
    if not in_use:
        return spark.createDataFrame([], SHELF_SCHEMA + ", split STRING")
    rows = spark.read.schema(f"{SHELF_SCHEMA}, batch BIGINT, split STRING, place INT, bucket INT").parquet(f"{out}/held")
    by_place = [[b for b, (place, _) in in_use.items() if place == p] for p in (0, 1)]
    rows = rows.where(((F.col("place") == 0) & F.col("bucket").isin(by_place[0])) | ((F.col("place") == 1) & F.col("bucket").isin(by_place[1])))
    # A version without rows for a split leaves that folder's older rows behind; their batch tells them apart.
    current = spark.createDataFrame([(b, batch) for b, (_, batch) in in_use.items()], "bucket INT, batch BIGINT")
    return rows.join(F.broadcast(current), ["bucket", "batch"], "left_semi").select(*SHELF_COLUMNS, "split")


def run_split_tables(stream: DataFrame, out: str, checkpoint: str, n_buckets: int = N_BUCKETS) -> None:
    """Bring the tables under ``out`` up to date with what has landed.

    After each micro-batch they equal ``split.split_interactions`` of all rows so far.
    ``n_buckets`` must stay the same for a table; more buckets mean smaller rewrites.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        assigned = split.assign_split(batch).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int")).persist()
        assigned.where("split = 'train'").select(*SHELF_COLUMNS).write.mode("overwrite").parquet(f"{out}/drawn_train/batch={batch_id}")
        new = assigned.where("split <> 'train'")
        in_use = _in_use(spark, out, before=batch_id)
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if touched:
            earlier = _held_rows(spark, out, {b: in_use[b] for b in touched if b in in_use})
            held = split.assign_split(new.select(*SHELF_COLUMNS).unionByName(earlier.select(*SHELF_COLUMNS)))
            in_use |= {b: (1 - in_use[b][0] if b in in_use else 0, batch_id) for b in touched}
            places = spark.createDataFrame([(b, in_use[b][0]) for b in touched], "bucket INT, place INT")
            final = split.alternate_holdout(held).withColumns(
                {"bucket": F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int"), "batch": F.lit(batch_id).cast("bigint")}
            )
            # Few files per bucket, but several tasks for a bucket with a very active reader.
            final = final.join(F.broadcast(places), "bucket").hint("rebalance", "bucket")
            final.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("split", "place", "bucket").parquet(f"{out}/held")
        rows = [(b, place, version) for b, (place, version) in in_use.items()]
        versioned.commit(spark.createDataFrame(rows, IN_USE_SCHEMA).coalesce(1), f"{out}/in_use", batch_id)
        assigned.unpersist()

    run_batches(stream, update, checkpoint)


def read_split_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The train, validation and test tables as of the last complete micro-batch."""
    last = versioned.latest_version(spark, f"{out}/in_use")
    if last is None:
        raise ValueError(f"{out} holds no split tables yet")
    held = _held_rows(spark, out, _in_use(spark, out))
    drawn = spark.read.schema(f"{SHELF_SCHEMA}, batch BIGINT").parquet(f"{out}/drawn_train").where(F.col("batch") <= last)
    tables = {name: held.where(F.col("split") == name).select(*SHELF_COLUMNS) for name in split.SPLITS}
    return tables | {"train": tables["train"].unionByName(drawn.select(*SHELF_COLUMNS))}
