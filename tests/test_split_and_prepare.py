import pytest
from pyspark.sql import functions as F

from shelfrank.operators import prepare, split
from shelfrank.operators.ordinal import ordinal_within
from shelfrank.sources.tables import SHELF_COLUMNS, shelf_log
from tests.oracle import assert_same_rows

SHELF_DDL = ("user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT, "
             "updated_at TIMESTAMP, loaded_at TIMESTAMP")


@pytest.mark.parametrize(
    "build,sql",
    [
        (lambda log: split.assign_split(log), split.ASSIGN_SPLIT_SQL),
        (lambda log: split.split_interactions(log), split.SPLIT_INTERACTIONS_SQL),
        (lambda log: split.split_summary(split.split_interactions(log)), split.SPLIT_SUMMARY_SQL),
        (lambda log: prepare.holdout_readers(split.split_interactions(log)), prepare.HOLDOUT_READERS_SQL),
        (lambda log: prepare.restrict_train_to_holdout_readers(split.split_interactions(log)), prepare.RESTRICT_TRAIN_SQL),
        (lambda log: prepare.distinct_rated_triples(split.split_interactions(log)), prepare.DISTINCT_RATED_TRIPLES_SQL),
        (lambda log: prepare.prepare_training_rows(split.split_interactions(log)), prepare.PREPARE_TRAINING_ROWS_SQL),
        (lambda log: prepare.sample_test_readers(split.split_interactions(log)), prepare.SAMPLE_TEST_READERS_SQL),
        (lambda log: prepare.cold_start_holdout_rows(split.split_interactions(log)), prepare.COLD_START_HOLDOUT_ROWS_SQL),
    ],
)
def test_split_family_matches_sql(spark, data_dir, build, sql):
    assert_same_rows(build(shelf_log(spark, data_dir)), sql, data_dir)


def test_split_on_odd_rows(spark, data_root_odd):
    assert_same_rows(split.split_interactions(shelf_log(spark, data_root_odd)), split.SPLIT_INTERACTIONS_SQL, data_root_odd)


def _rows(spark, tuples):
    return spark.createDataFrame(
        [(u, b, 1, r, 0, None, None) for u, b, r in tuples], SHELF_DDL
    )


def test_alternate_holdout_keeps_odd_rows(spark):
    # One reader holds out books 10..50 in test; a second holds out a single row.
    held = _rows(spark, [(1, 10, 1), (1, 20, 2), (1, 30, 3), (1, 40, 4), (1, 50, 5), (2, 7, 1)])
    out = split.alternate_holdout(held.withColumn("split", F.lit("test"))).collect()
    got = {(r.user_id, r.book_id): r.split for r in out}
    assert got == {(1, 10): "test", (1, 20): "train", (1, 30): "test", (1, 40): "train", (1, 50): "test", (2, 7): "test"}


def test_split_is_independent_of_partitioning(spark, small_dir):
    log = shelf_log(spark, small_dir)
    a = split.split_interactions(log.repartition(1))
    b = split.split_interactions(log.repartition(7, "book_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == log.count()


def test_holdout_keeps_ceil_half(spark, small_dir):
    log = shelf_log(spark, small_dir)
    first = split.assign_split(log).filter("split != 'train'").groupBy("user_id", "split").count()
    final = split.split_interactions(log).filter("split != 'train'").groupBy("user_id", "split").agg(F.count("*").alias("kept"))
    joined = first.join(final, ["user_id", "split"], "left").fillna(0, ["kept"])
    assert joined.filter(F.col("kept") != F.ceil(F.col("count") / 2)).count() == 0


def test_ordinal_matches_row_number_with_a_hot_group(spark):
    # A third of the rows share one group; nulls in the order column sort first.
    rows = [(0 if i % 3 == 0 else i % 17, None if i % 11 == 0 else (i * 7919) % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g INT, v INT, tie INT").repartition(5)
    order = [F.col("v").asc_nulls_first(), F.col("tie").asc()]
    got = ordinal_within(df, ["g"], order, "pos")
    from pyspark.sql import Window

    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1)
    assert got.select("g", "v", "tie", "pos").exceptAll(want.select("g", "v", "tie", "pos")).count() == 0


def test_fraction_is_validated():
    assert prepare.validate_fraction("0.05") == 0.05
    with pytest.raises(ValueError):
        prepare.validate_fraction(1.5)
    with pytest.raises(ValueError):
        prepare.validate_fraction("ten percent")


def test_split_job_writes_three_tables_and_reruns(spark, small_dir, tmp_out):
    from shelfrank.plans.splitting import read_split, run_split_job

    src = small_dir + "/shelf_interactions.parquet"
    paths = run_split_job(spark, src, tmp_out + "/split")
    paths = run_split_job(spark, src, tmp_out + "/split")  # a rerun overwrites
    back = read_split(spark, paths)
    assert back.count() == shelf_log(spark, small_dir).count()
    assert set(r.split for r in back.select("split").distinct().collect()) == {"train", "validation", "test"}
    assert back.select(*SHELF_COLUMNS).exceptAll(shelf_log(spark, small_dir)).count() == 0


@pytest.mark.parametrize("n_buckets", [64, 5000])
def test_bucketed_ordinal_matches_row_number_with_a_hot_group(spark, n_buckets):
    from pyspark.sql import Window

    from shelfrank.operators.ordinal import ordinal_by_buckets

    # A third of the rows share one group, with repeated and tied lead values.
    rows = [(0 if i % 3 == 0 else i % 17, (i * 7919) % 2003, None if i % 11 == 0 else i % 5) for i in range(6000)]
    df = spark.createDataFrame(rows, "g INT, lead BIGINT, tie INT").repartition(5)
    order = [F.col("lead").asc(), F.col("tie").asc_nulls_first()]
    got = ordinal_by_buckets(df, ["g"], "lead", order, "pos", n_buckets=n_buckets)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1)
    assert got.select("g", "lead", "tie", "pos").exceptAll(want.select("g", "lead", "tie", "pos")).count() == 0


def test_split_with_many_buckets_matches_sql(spark, data_dir, monkeypatch):
    from shelfrank.operators import ordinal

    monkeypatch.setattr(ordinal, "ROWS_PER_BUCKET", 97)
    assert_same_rows(split.split_interactions(shelf_log(spark, data_dir)), split.SPLIT_INTERACTIONS_SQL, data_dir)


def test_write_table_modes(spark, tmp_out):
    from pyspark.errors import AnalysisException

    from shelfrank.sources.tables import write_table

    df = spark.createDataFrame([(1, "train"), (2, "test")], "user_id BIGINT, split STRING")
    back = write_table(df, tmp_out + "/t", partition_by=["split"])
    assert back.count() == 2
    with pytest.raises(AnalysisException):
        write_table(df, tmp_out + "/t")
    assert write_table(df, tmp_out + "/t", mode="overwrite").count() == 2
