"""Streaming jobs over the shelf log and the CSV export lines.

Sources are folders of Parquet files that land in arrival order (``loaded_at`` for
the shelf log, ``line_id`` for export lines). Each ``run_*`` function starts its
query with ``availableNow`` (process what has landed, then stop) so a scheduler can
run it repeatedly; ``max_files_per_trigger`` bounds the size of a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot
from shelfrank.operators import shelf_state
from shelfrank.operators.split import assign_split
from shelfrank.sources import csv_export
from shelfrank.sources.tables import SHELF_COLUMNS
from shelfrank.streaming import changelog

SHELF_SCHEMA = (
    "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT, updated_at TIMESTAMP, loaded_at TIMESTAMP"
)
LINES_SCHEMA = "line_id BIGINT, source_file STRING, line STRING"


INGESTED_SCHEMA = SHELF_SCHEMA + ", load_period INT, batch BIGINT"


def shelf_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SHELF_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_batches(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``update`` with each micro-batch of what has landed, and its id."""
    _run(stream.writeStream.foreachBatch(update), checkpoint)


def run_ingest(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append the log to ``out`` dropping rows delivered twice, in any order of arrival.

    Repeats are equal in all seven columns, loaded_at included, so they share an
    arrival period. Each micro-batch removes its own repeats, then anti-joins
    against the rows already ingested for the periods it touches (partition pruning
    keeps that read to those periods), and writes what is new under its own batch
    folder, partitioned by period. A replayed batch rewrites its folder and never
    compares with itself, and no row is dropped for arriving late.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*SHELF_COLUMNS).withColumn("load_period", _load_period()).dropDuplicates()
        periods = [r["load_period"] for r in rows.select("load_period").distinct().collect()]
        seen = _ingested(spark, out)
        if seen is not None and periods:
            seen = seen.filter(F.col("load_period").isin(periods) & (F.col("batch") != batch_id))
            seen = seen.select(*SHELF_COLUMNS, "load_period")
            cond = [rows[c].eqNullSafe(seen[c]) for c in SHELF_COLUMNS] + [rows["load_period"] == seen["load_period"]]
            rows = rows.join(seen, cond, "left_anti")
        rows.write.mode("overwrite").partitionBy("load_period").parquet(f"{out}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(ingest), checkpoint)


LOAD_PERIOD_DAYS = 32


def _load_period() -> Column:
    """Arrival period of loaded_at: whole 32-day spans since the epoch, independent of time zone."""
    return F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000 * LOAD_PERIOD_DAYS)).cast("int")


def _ingested(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.schema(INGESTED_SCHEMA).option("basePath", out).parquet(f"{out}/batch=*")
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(out).select(*SHELF_COLUMNS)


def run_assign_split(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each row with its keyed split to one folder per split value."""
    _run(
        assign_split(stream).writeStream.format("parquet").option("path", out).partitionBy("split").outputMode("append"),
        checkpoint,
    )


def run_score_ratings(stream: DataFrame, reader_vectors: DataFrame, title_vectors: DataFrame, out: str, checkpoint: str) -> None:
    """Score each arriving 1-5 rating whose reader and book have vectors (stream-static joins)."""
    rated = stream.filter(F.col("rating").between(1, 5))
    r = reader_vectors.select("user_id", F.col("features").alias("_uf"))
    b = title_vectors.select("book_id", F.col("features").alias("_bf"))
    scored = rated.join(r, "user_id").join(b, "book_id").select(
        "user_id", "book_id", "rating", "updated_at", "loaded_at", dot("_uf", "_bf").alias("prediction")
    )
    _run(scored.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def run_csv_ingest(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Parse, validate and append export lines: valid rows and a quarantine, per batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = csv_export.convert_lines(batch)
        valid.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id:012d}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:012d}")

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_csv_ingest(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    rows = spark.read.parquet(f"{out}/rows").select("line_id", *[n for n, _ in csv_export.FIELDS])
    quarantine = spark.read.parquet(f"{out}/quarantine").select("line_id", "source_file", "line", "reason")
    return rows, quarantine


def combine_latest(rows: DataFrame) -> DataFrame:
    """Fold partial shelf states: the latest row wins and event counts add up."""
    return shelf_state.fold_states(rows)


def run_latest_state(stream: DataFrame, table: str, checkpoint: str, snapshot_every: int = 20) -> None:
    """Upsert each micro-batch into the shelf-state table keyed by (user_id, book_id).

    The batch is reduced to one partial state per pair and written on its own; the
    state is the fold of all partials, in which the later row wins by the latest-row
    rule and event counts add up, so late rows never overwrite newer ones and the
    result does not depend on batch boundaries.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_partial(shelf_state.latest_state(batch), table, batch_id)
        changelog.maybe_snapshot(batch.sparkSession, table, combine_latest, batch_id, snapshot_every)

    _run(stream.writeStream.foreachBatch(upsert), checkpoint)


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_state(spark, table, combine_latest).select(*shelf_state.STATE_COLUMNS)


COUNT_COLUMNS = ["user_id", "n_events", "n_reads", "n_ratings", "n_reviews", "first_updated_at", "last_updated_at"]


def combine_by_latest_batch(rows: DataFrame) -> DataFrame:
    """Keep, per reader, the row of the latest batch (rows carry cumulative counts)."""
    values = [c for c in COUNT_COLUMNS if c != "user_id"]
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select("user_id", *[F.col(f"_v.{c}").alias(c) for c in values])


def run_reader_counts(stream: DataFrame, table: str, checkpoint: str, snapshot_every: int = 20) -> None:
    """Per-reader counters kept in the streaming state store; each batch's changed readers are written."""
    counts = stream.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("is_read") == 1, 1)).alias("n_reads"),
        F.count(F.when(F.col("rating") != 0, 1)).alias("n_ratings"),
        F.count(F.when(F.col("is_reviewed") == 1, 1)).alias("n_reviews"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changelog.write_partial(changed.select(*COUNT_COLUMNS), table, batch_id)
        changelog.maybe_snapshot(changed.sparkSession, table, combine_by_latest_batch, batch_id, snapshot_every)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_reader_counts(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_state(spark, table, combine_by_latest_batch).select(*COUNT_COLUMNS)


ACTIVITY_COLUMNS = ["book_id", "window_start", "n_events", "n_rated", "n_late"]


def daily_activity_rows(rows: DataFrame, allowance: str = "3 days") -> DataFrame:
    """Rows with their UTC day window and whether they arrived within the allowance."""
    w = F.window("updated_at", "1 day")
    timed = rows.filter(F.col("updated_at").isNotNull()).select("book_id", "rating", "loaded_at", w.alias("w"))
    on_time = F.col("loaded_at") < F.col("w.end") + F.expr(f"INTERVAL {allowance}")
    return timed.select("book_id", F.col("w.start").alias("window_start"), "rating", "loaded_at", on_time.alias("on_time"))


def daily_activity(rows: DataFrame, allowance: str = "3 days") -> DataFrame:
    """Per (book, day): on-time rows, on-time rated rows, late rows."""
    t = daily_activity_rows(rows, allowance)
    return t.groupBy("book_id", "window_start").agg(
        F.count(F.when(F.col("on_time"), 1)).alias("n_events"),
        F.count(F.when(F.col("on_time") & (F.col("rating") != 0), 1)).alias("n_rated"),
        F.count(F.when(~F.col("on_time"), 1)).alias("n_late"),
    )


def combine_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("book_id", "window_start").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_rated").alias("n_rated"),
        F.sum("n_late").alias("n_late"), F.max("last_arrival").alias("last_arrival"),
    )


def run_daily_activity(stream: DataFrame, out: str, checkpoint: str, allowance: str = "3 days",
                       snapshot_every: int = 20) -> None:
    """Daily per-book activity by event time with a lateness allowance.

    A row is on time when it arrives (loaded_at) before its day window closes plus
    the allowance; later rows are written to a late-row report and counted only as
    ``n_late``. Each micro-batch's counts are written as a partial and summed on
    read, and a window is finished once the stream's arrival clock has passed its
    close. Lateness is judged per row from its own arrival time, so the result does
    not depend on micro-batch boundaries.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        timed = daily_activity_rows(batch, allowance)
        timed.filter(~F.col("on_time")).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id:012d}")
        arrival = batch.agg(F.max("loaded_at")).first()[0]
        partial = daily_activity(batch, allowance).withColumn("last_arrival", F.lit(arrival).cast("timestamp"))
        changelog.write_partial(partial, f"{out}/windows", batch_id)
        changelog.maybe_snapshot(batch.sparkSession, f"{out}/windows", combine_activity, batch_id, snapshot_every)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


FINISHED_COLUMNS = ["book_id", "window_start", "n_events", "n_rated"]


def run_finished_windows(stream: DataFrame, out: str, checkpoint: str, allowance_days: int = 3) -> None:
    """Write each (book, day) window once it is finished, with its on-time counts.

    On-time rows are grouped by book and by the window's close (end plus the
    allowance), with a watermark on that close: rows arrive in loaded_at order and an
    on-time row arrives before its close, so the watermark (latest close seen minus
    one day plus the allowance) never drops one, and Spark emits a window in append
    mode once the watermark passes its close. The file sink makes the output exactly
    once across restarts. Late rows are not part of these counts (see the late report).
    """
    span = allowance_days + 1
    timed = daily_activity_rows(stream, f"{allowance_days} days").filter("on_time")
    timed = timed.withColumn("close", F.col("window_start") + F.expr(f"INTERVAL {span} days"))
    counts = (
        timed.withWatermark("close", f"{span} days")
        .groupBy("book_id", "close")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("rating") != 0, 1)).alias("n_rated"))
        .select("book_id", (F.col("close") - F.expr(f"INTERVAL {span} days")).alias("window_start"), "n_events", "n_rated")
    )
    _run(counts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def read_daily_activity(spark: SparkSession, out: str, allowance: str = "3 days", finished_only: bool = False) -> DataFrame:
    table = changelog.read_state(spark, f"{out}/windows", combine_activity)
    if finished_only:
        clock = table.agg(F.max("last_arrival")).first()[0]
        table = table.filter(F.col("window_start") + F.expr(f"INTERVAL 1 day + INTERVAL {allowance}") <= F.lit(clock))
    return table.select(*ACTIVITY_COLUMNS)
