"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of copies that the mix should hold of it on average.
Among all rates that give each source its target number of words, entropy balancing takes
those that stray least from one copy each. They have the form ``exp(tilt * size)``, cut off
at the most copies allowed, and the tilts solve a convex problem: its gradient is the words
that a source has above its target, its second derivative a sum over documents. Both are
aggregates, so each Newton iteration is one Spark job over the table of document sizes.

The target of a source is shared out over its length bands (sizes from one power of two to
the next). Each band has its own tilt, so a source that shrinks keeps its long documents.

Rates become whole copies by a keyed draw. Long documents are rounded first, and what they
take too much or too little is made up by shorter ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import document_key, read_documents
from shelfrank.operators.ordinal import ordinal_within
from shelfrank.runtime import work_dir
from shelfrank.sources.tables import write_table

MAX_COPIES = 3
#: Weights of the sources in their order, repeated for further sources.
WEIGHTS = (1, 2, 3)
#: Largest share of a target by which the Newton iterations may miss it.
TOLERANCE = 1e-9
MAX_ITERATIONS = 60
#: Length bands that are rounded together.
BANDS_PER_ROUND = 3
ROWS_PER_BIN = 100_000
MIN_BINS = 64


def count_words(text: Column) -> Column:
    """Stretches of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _group_key(col: str) -> Column:
    """The values of a column as text that is never null, so that null is a group like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(col).cast("string")), F.lit(""))


def share_out(groups: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``groups (size, weight, ...)``: the sum of all sizes, shared by weight.

    No target passes ``max_copies`` times its group's size. What a group can't take goes to
    the others by weight, until none is above.
    """
    limit = F.col("size") * max_copies
    per_weight = None
    full = -1
    while True:
        is_full = F.lit(False) if per_weight is None else F.col("weight") * per_weight > limit
        row = groups.agg(
            F.count_if(is_full).alias("full"),
            (F.sum("size") - F.sum(F.when(is_full, limit).otherwise(0))).cast("double").alias("left"),
            F.sum(F.when(~is_full, F.col("weight"))).cast("double").alias("weights"),
        ).first()
        if row["full"] == full or not row["weights"]:
            return groups.withColumn("target", F.least(F.col("weight") * F.lit(per_weight or 0.0), limit.cast("double")))
        full, per_weight = row["full"], row["left"] / row["weights"]


def _solve_tilts(docs: DataFrame, targets: DataFrame, max_copies: int, folder: str) -> DataFrame:
    """(_group, _band, tilt): Newton iterations on the dual, for all groups and bands at once."""
    # Documents of one size share a rate, so the iterations read one row per group and size.
    tally = docs.where("_size > 0").groupBy("_group", "_band", "_size").agg((F.count(F.lit(1)) * F.col("_size")).alias("words"))
    tally = write_table(tally, f"{folder}/sizes")
    # Sizes within a band lie from 1 to 2 times its start, which brackets the tilt from both sides.
    wanted = F.log(F.least(F.col("target") / F.col("group_size"), F.lit(float(max_copies))))
    cells = tally.select("_group", "_band").distinct().join(targets, "_group").select(
        "_group", "_band", F.exp(wanted).alias("share"), (F.least(wanted, wanted / 2) - 0.01).alias("low"),
        (F.greatest(wanted, wanted / 2) + 0.01).alias("high"), (wanted / 1.5).alias("tilt"),
    )
    cells = write_table(cells.where("share > 0"), f"{folder}/tilts-0")
    rate = F.exp(F.col("tilt") * F.col("_size") / F.pow(F.lit(2.0), "_band"))
    free = rate < max_copies
    for step in range(1, MAX_ITERATIONS + 1):
        sums = tally.join(cells, ["_group", "_band"]).groupBy("_group", "_band", "share", "low", "high", "tilt").agg(
            F.sum("words").alias("words"),
            F.sum(F.col("words") * F.least(rate, F.lit(float(max_copies)))).alias("taken"),
            F.sum(F.when(free, F.col("words") * rate * F.col("_size") / F.pow(F.lit(2.0), "_band")).otherwise(0.0)).alias("slope"),
        )
        excess = F.col("taken") - F.col("share") * F.col("words")
        sums = sums.withColumn("miss", F.abs(excess) / (F.col("share") * F.col("words"))).withColumns({
            "low": F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(excess > 0, F.col("tilt")).otherwise(F.col("high")),
            "newton": F.when(F.col("slope") > 0, F.col("tilt") - excess / F.col("slope")),
        })
        inside = F.col("newton").between(F.col("low"), F.col("high"))
        moved = F.when(F.col("miss") <= TOLERANCE, F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        cells = write_table(sums.select("_group", "_band", "share", "low", "high", moved.alias("tilt"), "miss"), f"{folder}/tilts-{step}")
        if (cells.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.select("_group", "_band", "tilt")


def _first_until(rows: DataFrame, owed: DataFrame, n_bins: int) -> DataFrame:
    """Add ``_extra``: 1 for the rows of a group that come first by ``_order``, until their sizes sum up to ``owed``.

    ``_order`` lies between -1 and 1. It cuts a group into bins, so that no group is one task.
    """
    rows = rows.withColumn("_bin", F.floor((F.col("_order") + 1) / 2 * n_bins))
    earlier = Window.partitionBy("_group").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("_group", "_bin").agg(F.sum("_size").alias("_sum"))
    bins = bins.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).join(owed, "_group").drop("_sum")
    within = Window.partitionBy("_group", "_bin").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("_size").over(within) - F.col("_size") / 2
    return rows.join(bins, ["_group", "_bin"]).withColumn("_extra", (middle <= F.col("_owed")).cast("int"))


def mix_documents(docs: DataFrame, targets: DataFrame, group_col: str, size_col: str, key_col: str,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``rate`` and ``copies`` so that each group's sizes times copies sum up to its target.

    ``targets (<group_col>, target)`` has one row per group; null is a group of its own. A
    target above ``max_copies`` times the group's size is cut to that. ``key_col`` holds a
    hash that tells documents apart; the same keys give the same copies on every run. Rows
    with size 0 or null and rows of groups without a target get no copies. Existing columns
    ``rate`` and ``copies`` are replaced.
    """
    folder = work_dir(docs.sparkSession, "mix")
    kept = [c for c in docs.columns if c not in ("rate", "copies")]
    rows = docs.select(F.struct(*kept).alias("_row"), _group_key(group_col).alias("_group"),
                       F.coalesce(F.col(size_col), F.lit(0)).cast("bigint").alias("_size"), F.col(key_col).alias("_key"))
    rows = rows.withColumn("_band", F.floor(F.log2(F.greatest("_size", F.lit(1)))).cast("int"))
    sizes = rows.groupBy("_group").agg(F.sum("_size").alias("group_size"))
    targets = targets.select(_group_key(group_col).alias("_group"), "target").join(sizes, "_group").where("group_size > 0")
    tilts = _solve_tilts(rows, write_table(targets, f"{folder}/targets"), max_copies, folder)
    rate = F.round(F.least(F.exp(F.col("tilt") * F.col("_size") / F.pow(F.lit(2.0), "_band")), F.lit(float(max_copies))), 9)
    draw = F.pmod(F.xxhash64("_key", F.lit("copies")), F.lit(1 << 52)) / float(1 << 52)
    rated = rows.join(tilts, ["_group", "_band"], "left").select(
        "_row", "_group", "_size", "_key", F.when((F.col("_size") > 0) & F.col("tilt").isNotNull(), rate).otherwise(0.0).alias("rate"),
        F.floor(F.col("_band") / BANDS_PER_ROUND).cast("int").alias("_round"),
    ).withColumn("_whole", F.floor("rate").cast("int")).withColumn("_order", draw - (F.col("rate") - F.col("_whole")))
    rated = write_table(rated, f"{folder}/rates")

    # At most one round per three powers of two of the longest document.
    rounds = sorted(((r["_round"], r["count"]) for r in rated.groupBy("_round").count().collect()), reverse=True)
    carried = None
    done = []
    for number, n_rows in rounds:
        part = rated.where(F.col("_round") == number)
        owed = part.groupBy("_group").agg(F.sum((F.col("rate") - F.col("_whole")) * F.col("_size")).alias("_owed"))
        if carried is not None:
            owed = owed.unionByName(carried).groupBy("_group").agg(F.sum("_owed").alias("_owed"))
        # Sums of doubles may differ in their last digits from run to run; decisions must not.
        owed = write_table(owed.withColumn("_owed", F.round("_owed", 3) + 0.0001), f"{folder}/owed-{number}")
        open_rows = _first_until(part.where((F.col("rate") > 0) & (F.col("_whole") < max_copies)), owed,
                                 max(MIN_BINS, math.ceil(n_rows / ROWS_PER_BIN)))
        closed = part.where((F.col("rate") <= 0) | (F.col("_whole") >= max_copies)).withColumn("_extra", F.lit(0))
        copies = (F.col("_whole") + F.col("_extra")).alias("copies")
        columns = ["_row", "rate", copies, "_group", (F.col("_extra") * F.col("_size")).alias("_taken")]
        decided = write_table(open_rows.select(*columns).unionByName(closed.select(*columns)), f"{folder}/copies-{number}")
        taken = decided.groupBy("_group").agg((-F.sum("_taken")).cast("double").alias("_owed"))
        carried = owed.unionByName(taken).groupBy("_group").agg(F.sum("_owed").alias("_owed"))
        done.append(decided.select("_row.*", "rate", "copies"))
    if not done:
        return docs.select(*kept, F.lit(0.0).alias("rate"), F.lit(0).alias("copies"))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents so that their sources share all words by ``WEIGHTS``.

    Returns ``doc_id, size, source_size, target, taken``: words of the document and of its
    source, the words its source should give, and those the mix takes from the document.
    """
    folder = work_dir(spark, "mix-sources")
    docs = read_documents(spark, base_dir, "doc_id", "source", "text")
    # The texts are read once; everything else works on this narrow table.
    sized = write_table(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), document_key().alias("key")),
                        f"{folder}/sizes")
    sources = ordinal_within(sized.groupBy("source").agg(F.sum("size").alias("size")), [], [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    sources = write_table(share_out(sources.withColumn("weight", weight)), f"{folder}/targets")
    mixed = mix_documents(sized, sources, "source", "size", "key").withColumn("_group", _group_key("source"))
    goals = sources.select(_group_key("source").alias("_group"), F.col("size").alias("source_size"), "target")
    return mixed.join(goals, "_group").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
