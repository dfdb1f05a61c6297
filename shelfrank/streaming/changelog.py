"""A state table kept as per-batch partial states plus periodic snapshots.

Each micro-batch writes only its own partial state to ``<root>/changes/batch=<id>``
(overwriting an earlier attempt of the same batch, so a replay is harmless). The
current state is the combination of the latest committed snapshot with every later
partial; ``combine`` must be associative (max of a struct, sums, latest by batch).
Every ``snapshot_every`` batches the partials are folded into a new snapshot, which
is committed only after it is complete, so reads stay proportional to the state
plus a bounded tail of partials, and writes stay proportional to the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.streaming import versioned

Combine = Callable[[DataFrame], DataFrame]


def write_partial(partial: DataFrame, root: str, batch_id: int) -> None:
    partial.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/changes/batch={batch_id:012d}"
    )


def _changes(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", f"{root.rstrip('/')}/changes").parquet(f"{root.rstrip('/')}/changes/batch=*")
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def read_state(spark: SparkSession, root: str, combine: Combine, upto: int | None = None) -> DataFrame | None:
    """The combined state of every committed snapshot and partial (up to batch ``upto``)."""
    snap_v = versioned.latest_version(spark, f"{root.rstrip('/')}/snapshots", None if upto is None else upto + 1)
    parts = []
    if snap_v is not None:
        snap = versioned.read_current(spark, f"{root.rstrip('/')}/snapshots", snap_v + 1)
        parts.append(snap.withColumn("batch", F.lit(snap_v).cast("bigint")))
    changes = _changes(spark, root)
    if changes is not None:
        changes = changes.withColumn("batch", F.col("batch").cast("bigint"))
        if snap_v is not None:
            changes = changes.filter(F.col("batch") > snap_v)
        if upto is not None:
            changes = changes.filter(F.col("batch") <= upto)
        parts.append(changes)
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return combine(rows)


def maybe_snapshot(spark: SparkSession, root: str, combine: Combine, batch_id: int, snapshot_every: int) -> None:
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        state = read_state(spark, root, combine, upto=batch_id)
        if state is not None:
            versioned.commit(state, f"{root.rstrip('/')}/snapshots", batch_id)
