"""Filtered scoring finds the same lists as scoring every pair."""

import numpy as np
import pytest

from shelfrank.operators import lsh, topk


def _direct(queries, items, k, cosine, skip=None):
    scores = topk._scores(queries, items, cosine)
    for row, barred in enumerate(skip or []):
        scores[row, barred] = -np.inf
    rows, cols, ranks = topk._top_rows(scores, np.full(len(queries), k))
    return rows, cols, scores[rows, cols], ranks


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("copies", [1, 20, 3000])
def test_filtered_lists_equal_direct_ones(cosine, copies):
    source = np.random.default_rng(5)
    items = np.tile(source.normal(size=(9000 // copies, 8)) * source.exponential(size=(9000 // copies, 1)), (copies, 1))
    items[3::50] = 0
    queries = source.normal(size=(60, 8))
    queries[0], queries[1] = 0, items[4]
    skip = [source.choice(9000, 40, replace=False) for _ in queries]
    matrix = topk.ItemMatrix(np.arange(9000), items, cosine)
    assert matrix.filtered
    for barred in (None, skip):
        for got, want in zip(matrix.top(queries, 50, skip=barred), _direct(queries, items, 50, cosine, barred)):
            assert np.array_equal(got, want)
    if copies == 1:
        served, _ = matrix._filtered(queries, 50, None, None)
        assert served.sum() == 59  # all but the zero query


def test_items_may_arrive_in_any_order_and_number():
    source = np.random.default_rng(6)
    items, queries = source.normal(size=(12_000, 8)), source.normal(size=(40, 8))
    top = lsh._RunningTop(30, cosine=True, batch_items=5000)
    top.add(False, np.arange(40), queries)
    order = source.permutation(12_000)
    for a in range(0, 12_000, 1000):
        top.add(True, order[a : a + 1000], items[order[a : a + 1000]])
    found = np.concatenate([b.column(2).to_numpy() for b in top.rows()])
    assert np.array_equal(found, _direct(queries, items, 30, True)[1])


@pytest.mark.parametrize("cosine", [False, True])
def test_tiles_that_cannot_reach_a_list_are_left_out(cosine):
    source = np.random.default_rng(7)
    items = np.repeat(source.normal(size=(20, 8)), 1000, axis=0) + source.normal(size=(20_000, 8)) / 5
    items[::500] = 0
    matrix = topk.ItemMatrix(np.arange(20_000), items, cosine)
    queries = np.concatenate([source.normal(size=(50, 8)), items[1:200:7], -items[1:200:7]])
    unit = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    step = np.clip((matrix.axes @ unit.T + 1) * (topk.FILTER_ANGLES / 2), 0, topk.FILTER_ANGLES - 1).astype(int)
    most = np.take_along_axis(matrix.reach, step, axis=1)
    best = np.maximum.reduceat(matrix.scaled @ unit.T, matrix.starts, axis=0)
    assert (best <= most).all()
    tenth = np.sort(matrix.scaled @ unit.T, axis=0)[-10]
    assert (most >= tenth).mean() < 0.2
    for got, want in zip(matrix.top(queries, 10), _direct(queries, items, 10, cosine)):
        assert np.array_equal(got, want)
