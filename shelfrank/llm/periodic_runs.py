"""Periodic runs in texts: stretches of words that repeat with one period, found by internal pattern matching.

The words of many documents form one sequence in which no two documents share a symbol. Its
suffix array puts equal blocks side by side, and a wavelet tree over the array answers where
a block occurs next after a given position. Blocks of each power of two in length ask this
for the window behind them: a run of period p repeats one of its blocks p words later. Where
a block overlaps its own copies, its occurrences form a progression whose step is the period
of a run found with shorter blocks; the search goes on behind that run. Every distance found
is a candidate period, and comparing the words around it gives the run's exact ends.

Block ranks from building the suffix array also tell the longest common extension of two
positions in a few steps, so the work grows with the number of words, not with its square.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.runtime import ship_by_value

ship_by_value(__name__)

MIN_WORDS = 12
#: Shorter runs could lie between the starts of the shortest blocks.
LEAST_MIN_WORDS = 9
#: Words searched at once; a longer document is searched alone.
WORDS_HELD = 1 << 17

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _opens(keys: np.ndarray) -> np.ndarray:
    """True where a sorted key differs from the one before."""
    return np.r_[True, keys[1:] != keys[:-1]][: len(keys)]


def rank_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each power of two the rank of the block of that length at every position.

    Blocks are equal where their ranks are. A rank is the first place of its block in the
    suffix array. The last level has no equal blocks. Each rank array ends with -1 for the
    position behind the last symbol.
    """
    n = len(symbols)
    suffixes = np.argsort(symbols, kind="stable")
    opens = _opens(symbols[suffixes])
    rank = np.full(n + 1, -1, np.int32)
    rank[suffixes] = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    levels, length = [rank], 1
    shared = suffixes[~(opens & np.r_[opens[1:], True][:n])]
    while len(shared):
        key = rank[shared].astype(np.int64) * (n + 1) + rank[np.minimum(shared + length, n)] + 1
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        old = rank[shared]
        groups = _opens(old)
        place = old + np.arange(len(old)) - np.flatnonzero(groups)[np.cumsum(groups) - 1]
        suffixes[place] = shared
        opens = _opens(key)
        rank = rank.copy()
        rank[shared] = place[opens][np.cumsum(opens) - 1]
        levels.append(rank)
        shared = shared[~(opens & np.r_[opens[1:], True])]
        length *= 2
    return suffixes, levels


class WaveletTree:
    """Answers range successor queries over an array of the numbers from 0 to n - 1."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.levels = []
        for bit in reversed(range(max(1, (self.n - 1).bit_length()))):
            is_one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~is_one)].astype(np.int32)))
            values = np.concatenate([values[~is_one], values[is_one]])

    def successor(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value of at least ``least`` in each range ``[left, right)``; n where there is none."""
        a, b, smaller = left, right, np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            za, zb, one = zeros[a], zeros[b], (least >> bit & 1).astype(bool)
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        none = (smaller >= right - left) | (least >= self.n)
        a, b, skip, value = left, right, np.where(none, 0, smaller), np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = skip >= zb - za
            skip = skip - np.where(one, zb - za, 0)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(none, self.n, value)


def _extend(levels: list[np.ndarray], first: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretch around ``first`` in which words ``period`` apart are equal."""
    start, end = first.copy(), first.copy()
    for size, rank in reversed([(1 << k, rank) for k, rank in enumerate(levels)]):
        end += size * (rank[end] == rank[end + period])
        earlier = start - size
        start -= size * ((earlier >= 0) & (rank[np.maximum(earlier, 0)] == rank[np.maximum(earlier, 0) + period]))
    return start, end + period


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs as rows (start, end, period), by start and then period.

    A run has at least ``min_words`` symbols and twice its smallest period, and no
    neighbouring symbol extends it.
    """
    if min_words < LEAST_MIN_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_MIN_WORDS} words can't be found")
    runs = np.empty((0, 3), np.int64)
    n = len(symbols)
    suffixes, levels = rank_blocks(symbols)
    if len(levels) <= 3:  # no four words occur twice
        return runs
    tree = WaveletTree(suffixes)
    for level in range(2, len(levels) - 1):
        size, rank = 1 << level, levels[level]
        # Blocks start every half length: each run of a period in this range holds one together with its next copy.
        least, most = 1 if level == 2 else 3 * size // 2 - 1, 3 * size - 2
        at = np.arange(0, n - size + 1, size // 2)
        left = rank[at]
        right = np.searchsorted(rank[suffixes], left, "right")
        repeated = right - left > 1
        at, left, right = at[repeated], left[repeated], right[repeated]
        short = runs[runs[:, 2] <= size // 2]
        reach = np.zeros(n, np.int64)
        np.maximum.at(reach, short[:, 0], short[:, 1])
        after = np.maximum(at + least, np.maximum.accumulate(reach)[at] - size + 1)
        found = []
        while len(at):
            copy = tree.successor(left, right, after)
            near = copy <= np.minimum(at + most, n - 1)
            at, left, right, copy = at[near], left[near], right[near], copy[near]
            found.append(np.stack([at, copy - at], axis=1))
            after = copy + 1
        first, period = np.concatenate(found).T if found else np.empty((2, 0), np.int64)
        start, end = _extend(levels, first, period)
        long = end - start >= np.maximum(min_words, 2 * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[long]])
        # A multiple of a run's period describes the same stretch: the smallest one stays.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[_opens(runs[:, 0]) | _opens(runs[:, 1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], min_words: int) -> tuple[list[int], np.ndarray, list[bytes]]:
    """Number of runs of each document, all runs with their start in it, and the texts without repeats."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    symbols = np.empty(sum(map(len, texts)), np.int64)
    begins = np.r_[0, np.cumsum([len(words) for words in texts])].astype(np.int64)
    for words, begin, end in zip(texts, begins, begins[1:]):
        symbols[begin:end] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        numbers.clear()  # the numbers go on, so the next document gets symbols of its own
    runs = find_runs(symbols, min_words) if len(symbols) else np.empty((0, 3), np.int64)
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    repeats = np.cumsum(change) > 0
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    n_runs = np.bincount(owner, minlength=len(texts))
    collapsed = [
        b" ".join([w for w, drop in zip(words, repeats[begin : begin + len(words)].tolist()) if not drop] if found else words)
        for words, begin, found in zip(texts, begins, n_runs)
    ]
    return n_runs.tolist(), np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), collapsed


def mark_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    Words are stretches of characters other than ASCII white space, numbered from 0.
    ``runs`` holds the periodic runs of at least ``min_words`` words and two periods, by start
    and then period. ``collapsed`` is the text without the words that a run repeats, joined
    by one space; each run keeps its first period. A null text has no runs and collapses to
    an empty one. Existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            n_runs, runs, collapsed, held, n_words = [], [np.empty((0, 3), np.int64)], [], [], 0
            for place, text in enumerate(column, start=1):
                held.append((text.as_py() or b"").split())
                n_words += len(held[-1])
                if n_words >= WORDS_HELD or place == len(column):
                    found = _search(held, min_words)
                    n_runs += found[0]
                    runs.append(found[1])
                    collapsed.append(pa.array(found[2], pa.binary()).cast(pa.string()))
                    held, n_words = [], 0
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(RUN_TYPE))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_runs)].astype(np.int32)), rows)
            texts = pa.concat_arrays(collapsed) if collapsed else pa.array([], pa.string())
            yield pa.StructArray.from_arrays([lists, texts], names=["runs", "collapsed"])

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    marked = docs.select(*kept, search(F.col("text").cast("binary")).alias("_found"))
    return marked.select(*kept, "_found.runs", "_found.collapsed")


def report_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first by start and then period where lengths tie; its columns
    are null without runs. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    marked = mark_runs(docs.select("doc_id", "text"), min_words)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return marked.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_top"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("_top.start")).alias("start"), F.col("_top.length").alias("length"), (-F.col("_top.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("_top.length") / -F.col("_top.period")).cast("bigint").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
