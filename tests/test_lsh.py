import numpy as np
from pyspark.sql import functions as F

from shelfrank.operators import lsh, retrieval
from shelfrank.sources.tables import reader_vectors, title_vectors


def _recall(approx, exact, q, i):
    hit = approx.select(q, i).withColumn("_h", F.lit(1))
    per = exact.select(q, i).join(hit, [q, i], "left").groupBy(q).agg(F.avg(F.coalesce("_h", F.lit(0))).alias("r"))
    return per.agg(F.avg("r")).first()[0]


def _check_lists(df, q, i):
    rows = df.collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r[q], []).append((r["rank"], r[i], r["score"]))
    for lst in by_q.values():
        lst.sort()
        ids = [x[1] for x in lst]
        scores = [x[2] for x in lst]
        assert len(ids) == len(set(ids))
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))


def test_index_rows_and_determinism(spark, small_dir, tmp_out):
    tv = title_vectors(spark, small_dir)
    idx = lsh.build_index(tv, "book_id", n_tables=5, n_bits=6, seed=20)
    assert idx.count() == 5 * tv.count()
    assert idx.groupBy("table_no", "id").count().filter("count > 1").count() == 0
    assert idx.filter((F.col("bucket") < 0) | (F.col("bucket") >= 64)).count() == 0
    again = lsh.build_index(tv, "book_id", n_tables=5, n_bits=6, seed=20)
    assert idx.exceptAll(again).count() == 0
    lsh.save_index(idx, tmp_out + "/idx", {"n_tables": 5, "n_bits": 6, "seed": 20})
    back, params = lsh.load_index(spark, tmp_out + "/idx")
    assert params["n_bits"] == 6 and back.exceptAll(idx).count() == 0 and idx.exceptAll(back).count() == 0


def test_positive_multiples_share_buckets(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((50, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)] + [
        (100 + i, [float(3.0 * x) for x in v]) for i, v in enumerate(base)
    ]
    df = spark.createDataFrame(rows, "id BIGINT, features ARRAY<FLOAT>")
    idx = lsh.build_index(df, "id", n_tables=4, n_bits=10, seed=20)
    a = idx.filter("id < 100")
    b = idx.filter("id >= 100").withColumn("id", F.col("id") - 100)
    assert a.exceptAll(b).count() == 0


def test_ann_books_recall_and_exact_scores(spark, data_dir):
    tv = title_vectors(spark, data_dir)
    approx = lsh.ann_similar(tv, "book_id", 50).persist()
    exact = retrieval.similar(tv, "book_id", 50)
    assert _recall(approx, exact, "query_id", "neighbor_id") >= 0.8
    _check_lists(approx, "query_id", "neighbor_id")
    both = approx.join(exact.select("query_id", "neighbor_id", F.col("score").alias("e")), ["query_id", "neighbor_id"])
    assert both.filter(F.abs(F.col("score") - F.col("e")) > 1e-6).count() == 0


def test_ann_recommend_recall(spark, data_dir):
    rv, tv = reader_vectors(spark, data_dir), title_vectors(spark, data_dir)
    approx = lsh.ann_recommend(rv, tv, 100).persist()
    exact = retrieval.recommend(rv, tv, 100)
    assert _recall(approx, exact, "user_id", "book_id") >= 0.8
    _check_lists(approx, "user_id", "book_id")


def test_full_length_lists_reach_their_recall(spark, data_dir):
    rv, tv = reader_vectors(spark, data_dir), title_vectors(spark, data_dir)
    readers = lsh.ann_similar(rv, "user_id", 500).persist()
    assert _recall(readers, retrieval.similar(rv, "user_id", 500), "query_id", "neighbor_id") >= 0.8
    assert _recall(lsh.ann_recommend(rv, tv, 500), retrieval.recommend(rv, tv, 500), "user_id", "book_id") >= 0.8
    plan = lsh.ann_similar(rv, "user_id", 500)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_visiting_every_bucket_gives_the_exact_lists(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lsh, "QUERY_BLOCK", 8)  # many parts per bucket
    tv = title_vectors(spark, small_dir)
    found = lsh.ann_top_k(tv, tv, 40, "cosine", "book_id", "book_id", n_bits=3, recall=1.0)
    exact = retrieval.similar(tv, "book_id", 40).withColumnsRenamed({"query_id": "q", "neighbor_id": "i"})
    rows = found.select("q", "rank", "i"), exact.select("q", "rank", "i")
    assert rows[0].exceptAll(rows[1]).count() == 0 and rows[1].exceptAll(rows[0]).count() == 0


def test_small_item_tables_are_not_shuffled_to_their_queries(spark, small_dir, monkeypatch):
    """Items reach the tasks by broadcast or, if they are too many, by a shuffle; the lists are the same."""
    tv = title_vectors(spark, small_dir)
    found = lsh.ann_top_k(tv, tv, 20, "dot", "book_id", "book_id", n_bits=3)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = sorted(map(tuple, found.collect()))
    monkeypatch.setattr(lsh, "_search_broadcast", None)
    monkeypatch.setattr(lsh.topk, "BROADCAST_LIMIT_BYTES", 1)
    assert rows == sorted(map(tuple, lsh.ann_top_k(tv, tv, 20, "dot", "book_id", "book_id", n_bits=3).collect()))


def test_running_top_merges_batches_and_breaks_ties_by_id(monkeypatch):
    monkeypatch.setattr(lsh, "SCORE_CELLS", 1)  # score after every batch
    top = lsh._RunningTop(3, cosine=False)
    top.add(False, np.array([1]), np.array([[1.0, 0.0]]))
    for i in (9, 4, 7, 2):
        top.add(True, np.array([i]), np.array([[1.0, float(i)]]))
    top.add(True, np.array([8]), np.array([[5.0, 0.0]]))
    assert [(r["rank"], r["i"], r["score"]) for b in top.rows() for r in b.to_pylist()] == [(1, 8, 5.0), (2, 2, 1.0), (3, 4, 1.0)]


def test_capped_search_takes_the_items_met_in_most_tables(spark):
    index = "table_no INT, bucket BIGINT, id BIGINT"
    q_index = spark.createDataFrame([(0, 1, 1), (1, 1, 1), (0, 5, 2), (1, 5, 2)], index)
    i_index = spark.createDataFrame([(0, 1, 10), (1, 0, 10), (0, 1, 11), (1, 1, 11), (0, 0, 12), (1, 1, 12)], index)
    queries = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "id BIGINT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(10, [3.0]), (11, [1.0]), (12, [9.0])], "id BIGINT, features ARRAY<FLOAT>")
    found = lsh.capped_search(q_index, i_index, queries, items, 5, "dot", "id", "id", 2)
    # Item 11 shares both buckets; 10 and 12 share one, and the smaller id is taken.
    assert sorted(map(tuple, found.collect())) == [(1, 1, 10, 3.0, 2), (1, 2, 11, 1.0, 2)]


def test_blocks_grow_with_the_queries(spark):
    """Each block reads the items it visits, so their number must not follow the number of queries."""
    queries = spark.range(1)
    assert lsh._query_block(queries, 1000) == lsh.QUERY_BLOCK
    assert lsh._query_block(queries, 10**9) == lsh.LARGE_QUERY_BLOCK


def test_capped_search_makes_no_row_of_a_candidate(spark):
    """The search in memory finds what joining both indexes finds, without their pairs in the plan."""
    source = np.random.default_rng(4)
    rows = [(i, source.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]  # many ties
    vectors = spark.createDataFrame(rows, "id BIGINT, features ARRAY<FLOAT>")
    index = lsh.build_index(vectors, "id", n_tables=4, n_bits=3, dim=4)
    for metric, cap in (("dot", 60), ("cosine", 1000)):
        args = index.where("id < 40"), index, vectors, vectors, 20, metric, "id", "id", cap
        found = lsh.capped_search(*args)
        assert "count(1)" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lsh._capped_join(*args).collect()))
