"""Equal vectors tie wherever they stand, and vectors of mixed lengths are refused."""

import numpy as np
import pytest

from shelfrank.operators import topk


@pytest.mark.parametrize("broadcast_limit", [topk.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_repeated_vectors_rank_by_id(spark, monkeypatch, broadcast_limit, metric):
    monkeypatch.setattr(topk, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(topk, "LARGE_ITEM_BLOCK", 150)
    source = np.random.default_rng(11)
    vectors = source.normal(size=(60, 16)).astype(np.float32)[source.integers(0, 60, 700)]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id BIGINT, features ARRAY<FLOAT>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(source.normal(size=(90, 16)))], "id BIGINT, features ARRAY<FLOAT>")
    same = {i: v.tobytes() for i, v in enumerate(vectors)}
    lists = {}
    for r in topk.exact_top_k(queries, items, 100, metric).orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append(r)
    assert len(lists) == 90
    for rows in lists.values():
        assert len(rows) == 100
        for a, b in zip(rows, rows[1:]):
            assert a.score > b.score or a.neighbor_id < b.neighbor_id
            if same[a.neighbor_id] == same[b.neighbor_id]:
                assert a.score == b.score


def test_mixed_vector_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0])], "id BIGINT, features ARRAY<FLOAT>")
    with pytest.raises(ValueError, match="1 vectors of the item table"):
        topk.exact_top_k(mixed.where("id < 3"), mixed, 2)


def test_items_do_not_meet_every_block_of_queries(spark):
    vectors = spark.range(300).selectExpr("id", "array(float(id), 1f) AS features")
    found, _ = topk.block_candidates(vectors, vectors, 5, query_block=10, item_block=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert found.count() == 1500
