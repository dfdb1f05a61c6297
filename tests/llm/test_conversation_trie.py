"""The trie from block digests against one grown turn by turn."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import conversation_trie

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats that often start alike: copies, early ends, one very long one."""
    source = np.random.default_rng(seed)
    chats: list[list[tuple[str, str]]] = [[]]
    for _ in range(70):
        start = chats[source.integers(len(chats))]
        start = start[: source.integers(len(start) + 1)]
        more = [("user" if i % 2 else "assistant", "abc"[: source.integers(4)] + "é" * source.integers(2)) for i in range(source.integers(6))]
        chats.append(start + more)
    chats += [[("user", "hi")] * 60, [("user", "hi")] * 37] + [chats[5]] * 20
    ids = source.permutation(200_000)[: len(chats)]
    return {int(i): chat for i, chat in zip(ids, chats)}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_equals_plain_trie(spark, block_turns):
    chats = made_up_conversations(block_turns)
    rows = [(c, t, role, text) for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("other")).repartition(5)
    conversations = spark.createDataFrame([(c,) for c in chats], "conv_id BIGINT")
    found = conversation_trie.build_trie(turns, conversations, block_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(chats)


def test_frequent_parents_are_found_in_the_broadcast_table(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "MIN_FREQUENT", 2)
    chats = made_up_conversations(9)
    rows = [(c, t, role, text) for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    found = conversation_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == plain_trie({c: chat for c, chat in chats.items() if chat})


def test_nulls_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 2, "user", "b"), (2, 2, "user", "b"), (None, 1, "user", "lost"), (3, 1, "user", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    chats = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("user", "")]}
    assert {tuple(r) for r in conversation_trie.build_trie(turns).collect()} == plain_trie(chats)
    assert conversation_trie.build_trie(turns.limit(0)).count() == 0
    silent = conversation_trie.build_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert {tuple(r) for r in silent} == plain_trie({1: [], 2: [], 3: []})
