import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import retrieval, split, topk


def _vectors(spark, arr, name="id"):
    rows = [(int(i), [float(x) for x in v]) for i, v in arr]
    return spark.createDataFrame(rows, f"{name} BIGINT, features ARRAY<FLOAT>")


def _brute(q, items, k, cosine):
    out = {}
    ids = np.array([i for i, _ in items])
    m = np.array([v for _, v in items], dtype=np.float32).astype(np.float64)
    for qid, qv in q:
        v = np.asarray(qv, dtype=np.float32).astype(np.float64)
        s = m @ v
        if cosine:
            d = np.linalg.norm(m, axis=1) * np.linalg.norm(v)
            s = np.where(d == 0, 0.0, s / np.where(d == 0, 1, d))
        order = np.lexsort((ids, -s))[:k]
        out[qid] = [(int(ids[j]), float(s[j])) for j in order]
    return out


@pytest.fixture(scope="module")
def toy():
    rng = np.random.default_rng(3)
    items = [(int(i), rng.standard_normal(5)) for i in rng.choice(10**6, 300, replace=False)]
    items[5] = (items[5][0], np.zeros(5))  # an all-zero item
    items[6] = (items[6][0], items[7][1].copy())  # two identical items: an exact tie
    queries = [(int(i), rng.standard_normal(5)) for i in range(40)]
    queries[0] = (0, np.zeros(5))  # an all-zero query
    return queries, items


@pytest.mark.parametrize("metric", ["dot", "cosine"])
@pytest.mark.parametrize("blocks", [(4096, 4096, True), (7, 32, True), (7, 32, False)])
def test_exact_top_k_matches_brute_force(spark, toy, metric, blocks, monkeypatch):
    qb, ib, broadcast = blocks
    if not broadcast:
        monkeypatch.setattr(topk, "BROADCAST_LIMIT_BYTES", 0)
    queries, items = toy
    got = topk.exact_top_k(_vectors(spark, queries), _vectors(spark, items), 25, metric)
    if (qb, ib) != (4096, 4096):
        cands, n_ib = topk.block_candidates(_vectors(spark, queries), _vectors(spark, items), 25, metric,
                                            query_block=qb, item_block=ib)
        got = (cands.select("q", F.col("r").alias("rank"), "i", "score") if n_ib == 1 else topk.rank_candidates(cands, 25))
        got = got.select(F.col("q").alias("query_id"), "rank", F.col("i").alias("neighbor_id"), "score")
    want = _brute(queries, items, 25, metric == "cosine")
    rows = sorted(got.collect(), key=lambda r: (r.query_id, r.rank))
    by_q = {}
    for r in rows:
        by_q.setdefault(r.query_id, []).append((r.neighbor_id, r.score))
    assert set(by_q) == set(want)
    for q, lst in want.items():
        assert [i for i, _ in by_q[q]] == [i for i, _ in lst]
        assert np.allclose([s for _, s in by_q[q]], [s for _, s in lst], atol=1e-9)


def test_k_larger_than_items_lists_everything(spark, toy):
    queries, items = toy
    got = topk.exact_top_k(_vectors(spark, queries[:3]), _vectors(spark, items[:4]), 500)
    assert got.groupBy("query_id").count().filter("count != 4").count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_unseen_excludes_shelved(spark, toy, broadcast, monkeypatch):
    if not broadcast:
        monkeypatch.setattr(topk, "BROADCAST_LIMIT_BYTES", 0)
    queries, items = toy
    q = _vectors(spark, queries, "user_id")
    it = _vectors(spark, items, "book_id")
    best = topk.exact_top_k(q, it, 3, "dot", "user_id", "book_id", ("user_id", "book_id"))
    shelved = best.filter("rank <= 2").select("user_id", "book_id")
    got = topk.top_k_excluding(q, it, shelved, 3)
    assert got.join(shelved, ["user_id", "book_id"]).count() == 0
    assert got.filter("rank = 1").join(best.filter("rank = 3"), ["user_id", "book_id"]).count() == len(queries)


@pytest.mark.parametrize("broadcast_limit", [topk.BROADCAST_LIMIT_BYTES, 0])
def test_decoded_lists_are_not_shuffled(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(topk, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        vectors = spark.range(40).selectExpr("id AS user_id", "id AS book_id", "array(float(id % 7), 1f) AS features")
        readers, books = vectors.select("user_id", "features"), vectors.select("book_id", "features")
        reader_map = spark.range(1, 40).selectExpr("id AS user_id_csv", "concat('r', id) AS user_id")
        title_map = spark.range(39).selectExpr("id AS book_id_csv", "concat('b', id) AS book_id")
        decoded = retrieval.recommend_decoded(readers, books, reader_map, title_map, 12)
        plan = decoded._jdf.queryExecution().executedPlan().toString()
        if broadcast_limit:
            assert "Exchange" not in plan[: plan.index("MapInArrow")].replace("BroadcastExchange", "")
        expected = {
            (r.user_id, f"r{r.user_id}" if r.user_id else None, r["rank"], r.book_id, f"b{r.book_id}" if r.book_id < 39 else None, r.score)
            for r in retrieval.recommend(readers, books, 12).collect()
        }
        rows = [tuple(r) for r in decoded.collect()]
        assert len(rows) == 480 and set(rows) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
