"""Runs by pattern matching against a search over all periods."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import periodic_runs


def all_runs(words, min_words=12):
    """Maximal stretches for each period, the smallest period of each stretch."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_words(source):
    """Random words over a small alphabet, with repeated parts of many periods and lengths."""
    parts = []
    for _ in range(source.integers(1, 6)):
        part = source.integers(0, source.integers(1, 6), source.integers(1, 30))
        parts.append(np.resize(part, int(len(part) * source.uniform(0.5, 6))))
    return np.concatenate(parts)


def test_runs_equal_those_of_all_periods():
    source = np.random.default_rng(11)
    for _ in range(400):
        words = made_up_words(source)
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == all_runs(words.tolist())
    for words in (np.zeros(500, int), np.arange(3000) % 977, np.r_[np.arange(9) % 2, np.arange(1, 10) % 2]):
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == all_runs(words.tolist())
    with pytest.raises(ValueError):
        periodic_runs.find_runs(words, 5)


def test_range_successor():
    source = np.random.default_rng(12)
    for n in (1, 2, 65, 1000):
        values = source.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        left, least = source.integers(0, n, 300), source.integers(0, n + 5, 300)
        right = source.integers(left, n + 1)
        expected = [min((v for v in values[a:b] if v >= x), default=n) for a, b, x in zip(left, right, least)]
        assert tree.successor(left, right, least).tolist() == expected


def test_documents_keep_each_run_once(spark, monkeypatch):
    source = np.random.default_rng(13)
    texts = [" ".join(f"w{w}" for w in made_up_words(source)) for _ in range(60)]
    texts += ["", None, " \n ", "la\tla " * 4000, "Größe\x0b\x85 " * 9 + "ende", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").withColumn("runs", F.lit(1))
    monkeypatch.setattr(periodic_runs, "WORDS_HELD", 500)
    marked = {r.doc_id: r for r in periodic_runs.mark_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.report_runs(docs).collect()}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words)
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        runs = sorted((s, e - s, p) for s, e, p in runs)
        runs.sort(key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in marked[doc_id].runs] == runs and marked[doc_id].collapsed == collapsed.decode()
        row = report[doc_id]
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert row.collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0
