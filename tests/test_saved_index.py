"""The saved index: growing it equals building it anew, and new books find their neighbours."""

import numpy as np

from shelfrank.operators import retrieval, saved_index


def test_grown_index_equals_a_new_one(spark, tmp_out):
    source = np.random.default_rng(2)
    rows = [(i, [float(x) for x in source.normal(size=8)]) for i in range(900)]
    vectors = spark.createDataFrame(rows, "book_id BIGINT, features ARRAY<DOUBLE>")
    old, new = vectors.where("book_id < 800"), vectors.where("book_id >= 800")
    saved_index.create(old, "book_id", f"{tmp_out}/grown", n_bits=3)
    for _ in range(2):
        assert saved_index.add_vectors(new, "book_id", f"{tmp_out}/grown").count() == 900
    saved_index.create(vectors, "book_id", f"{tmp_out}/fresh", n_bits=3)
    grown, fresh = (saved_index.search(new, "book_id", f"{tmp_out}/{name}", 20) for name in ("grown", "fresh"))
    lists = sorted(grown.collect())
    assert lists == sorted(fresh.collect()) and len(lists) == 2000
    exact = retrieval.similar(vectors, "book_id", 20).where("query_id >= 800").collect()
    scores = {(r.query_id, r.neighbor_id): r.score for r in exact}
    shared = [r for r in lists if (r.q, r.i) in scores]
    assert len(shared) >= 0.8 * len(exact)
    assert all(abs(r.score - scores[r.q, r.i]) < 1e-9 for r in shared)
    assert saved_index.search(new.limit(0), "book_id", f"{tmp_out}/grown", 20).count() == 0
