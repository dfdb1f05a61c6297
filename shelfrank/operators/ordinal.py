"""Positions of rows within groups, computed without sending a group through one task.

``row_number()`` over a window sends every row of a group to a single task, so one
very active reader (or, for a global ranking, the whole table) becomes one task. Here
the rows are range-partitioned by (group, order) instead: a hot group spreads over
many partitions. Each partition numbers its rows locally, a small table of per
partition and group counts yields the rows that come before, and a join adds them.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.runtime import checkpoint_dir

_LOCAL_BITS = 33


def ordinal_within(df: DataFrame, group_cols: list[str], order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its group by ``order``.

    Rows that tie on every order column get distinct, consecutive positions. The
    sorted rows are checkpointed once so that the positions are fixed before the
    per-partition counts are taken from them.
    """
    checkpoint_dir(df.sparkSession)
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ordered = df.orderBy(*sort_keys).withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_pos", _LOCAL_BITS))

    spans = ordered.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select("_part", *group_cols, "_first", "_before")

    if not group_cols:
        # One row per partition: its size is bounded by the partition count.
        joined = ordered.join(F.broadcast(spans), "_part")
    else:
        cond = [ordered["_part"] == spans["_part"]] + [ordered[c].eqNullSafe(spans[c]) for c in group_cols]
        joined = ordered.join(spans, cond).drop(spans["_part"])
        for c in group_cols:
            joined = joined.drop(spans[c])
    return joined.withColumn(out_col, F.col("_before") + F.col("_pos") - F.col("_first")).drop(
        "_pos", "_part", "_first", "_before"
    )


ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 100_000
GRID = 4096


def ordinal_by_buckets(
    df: DataFrame, group_cols: list[str], lead_col: str, order: list[Column], out_col: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Like ``ordinal_within`` when the order starts with ``lead_col``, without materialising rows.

    Global quantiles of ``lead_col`` (one pass over that column, fixed as literals)
    cut every group into sub-groups along the order. Rows are counted per
    (group, sub-group); a window over those counts, at most ``n_buckets`` per group,
    gives each sub-group's offset; rows are numbered within their sub-group and the
    offset added. A heavy group spreads over its sub-groups, and since rows that tie
    on the whole order are identical, the result is the same on every run.

    By default the number of cut points follows the row count, so a sub-group holds
    about ``ROWS_PER_BUCKET`` rows times the group's share of all rows.
    """
    source = F.coalesce(F.col(lead_col).cast("double"), F.lit(float("-inf")))
    staged = df.withColumn("_lead", source)
    # One pass yields the row count and a fine grid of quantiles; the cut points are
    # taken from the grid, and only very large inputs need a second, finer pass.
    grid = [i / GRID for i in range(1, GRID)]
    first = staged.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_lead", grid, 4 * GRID).alias("q")).first()
    if n_buckets is None:
        n_buckets = min(MAX_BUCKETS, max(1, -(-first["n"] // ROWS_PER_BUCKET)))
    cuts = []
    if 1 < n_buckets <= GRID:
        step = GRID / n_buckets
        cuts = [first["q"][round(i * step) - 1] for i in range(1, n_buckets)]
    elif n_buckets > GRID:
        cuts = staged.approxQuantile("_lead", [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets)
    splits = sorted(set(c for c in cuts if c is not None and c not in (float("inf"), float("-inf"))))
    if splits:
        # A binary search over the fixed cut points, run in the JVM.
        bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol="_lead", outputCol="_bkd")
        tagged = bucketizer.transform(staged).withColumn("_bk", F.col("_bkd").cast("int")).drop("_lead", "_bkd")
    else:
        tagged = staged.withColumn("_bk", F.lit(0)).drop("_lead")
    counts = tagged.groupBy(*group_cols, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [tagged["_bk"] == offsets["_bk"]] + [tagged[c].eqNullSafe(offsets[c]) for c in group_cols]
    joined = tagged.join(offsets, cond).drop(offsets["_bk"])
    for c in group_cols:
        joined = joined.drop(offsets[c])
    local = F.row_number().over(Window.partitionBy(*group_cols, "_bk").orderBy(*order)) - 1
    return joined.withColumn(out_col, F.col("_before") + local).drop("_bk", "_before")
