"""Entropy balancing against a plain solver, and the mix of whole tables against its targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import mixing


def balanced_rates(sizes, target, most):
    """Rates of one length band by bisection on the tilt."""
    low, high = -50.0 / max(sizes), 50.0 / min(sizes)
    for _ in range(300):
        tilt = (low + high) / 2
        rates = np.minimum(np.exp(np.minimum(tilt * sizes, 50)), most)
        low, high = (tilt, high) if (rates * sizes).sum() < target else (low, tilt)
    return rates


def test_rates_solve_the_convex_problem(spark):
    source = np.random.default_rng(3)
    sizes = {"a": source.integers(64, 128, 40), "b": source.integers(1024, 2048, 30), None: np.array([5, 6, 7, 7])}
    share = {"a": 0.3, "b": 2.4, None: 2.9}
    rows = [(g, int(n), i * 100 + j) for i, (g, s) in enumerate(sizes.items()) for j, n in enumerate(s)]
    docs = spark.createDataFrame(rows, "kind STRING, words INT, id BIGINT").withColumn("rate", F.lit("replaced"))
    targets = spark.createDataFrame([(g, float(share[g] * s.sum())) for g, s in sizes.items()], "kind STRING, target DOUBLE")
    mixed = mixing.mix_documents(docs, targets, "kind", "words", "id").toPandas().sort_values("id")
    assert list(mixed.columns) == ["kind", "words", "id", "rate", "copies"]
    for g, s in sizes.items():
        part = mixed[mixed.kind.isna() if g is None else mixed.kind == g]
        expected = balanced_rates(s, share[g] * s.sum(), 3)
        assert np.allclose(part.rate, expected, atol=1e-6)
        assert ((part.copies - part.rate).abs() < 1 + 1e-9).all() and part.copies.between(0, 3).all()
        assert abs((part.copies * part.words).sum() - share[g] * s.sum()) <= s.max() / 2 + 1


def test_targets_are_shared_by_weight_up_to_a_limit(spark):
    groups = spark.createDataFrame([("a", 10, 3), ("b", 100, 2), ("c", 1000, 1), ("d", 0, 2)], "name STRING, size BIGINT, weight INT")
    found = {r["name"]: r["target"] for r in mixing.share_out(groups).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 300.0, "c": 780.0, "d": 0.0})
    assert mixing.share_out(groups.where("size = 0")).first()["target"] == 0.0
    assert mixing.share_out(groups.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["data_dir", "data_root_odd"])
def test_every_source_comes_near_its_target(spark, request, table):
    folder = request.getfixturevalue(table)
    mixed = mixing.mix_sources(spark, folder)
    rows = mixed.toPandas()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert (rows.taken <= 3 * rows["size"]).all()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").toPandas()
    words = texts.text.map(lambda t: len(t.encode().split()) if t else 0)
    assert rows["size"].sum() == words.sum()
    by_source = rows.groupby(["source_size", "target"], as_index=False).taken.sum()
    assert ((by_source.taken - by_source.target).abs() <= 0.03 * by_source.target + 1).all()
    assert by_source.target.sum() == pytest.approx(words.sum())
    again = mixed.sparkSession.createDataFrame(rows).exceptAll(mixing.mix_sources(spark, folder))
    assert again.count() == 0


def test_documents_without_words_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", 0, 1), ("a", None, 2), (None, 4, None), ("z", 9, 3)], "kind STRING, words INT, id BIGINT")
    targets = spark.createDataFrame([("a", 5.0), (None, 8.0)], "kind STRING, target DOUBLE")
    found = {(r["kind"], r["id"]): r["copies"] for r in mixing.mix_documents(docs, targets, "kind", "words", "id").collect()}
    assert found == {("a", 1): 0, ("a", 2): 0, (None, None): 2, ("z", 3): 0}
    assert mixing.mix_documents(docs.limit(0), targets, "kind", "words", "id").count() == 0
