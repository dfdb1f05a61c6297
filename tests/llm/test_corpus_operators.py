"""Operators over whole corpora: grouping, leaks, order, placement and search, against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import components, decontaminate, sharding, simhash, training_order, vector_search


def smallest_reachable(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(89, 95), (97, 97)]
    edges = spark.createDataFrame(pairs, "a BIGINT, b BIGINT")
    expected = {i: r for i, r in enumerate(smallest_reachable(98, pairs)) if r != i}
    assert {r.node: r.root for r in components.connected_components(edges).collect()} == expected
    assert components.connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_bucket_index_links_what_brute_force_links(distance):
    source = np.random.default_rng(5)
    centres = source.integers(0, 2**64, 40, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << source.integers(0, 64, (1_500, 4), np.uint64), axis=1)
    prints = np.unique(np.r_[source.choice(centres, 1_500) ^ flips, source.integers(0, 2**64, 500, np.uint64)])
    a, b = simhash.link_buckets(np.zeros(len(prints), int), prints, distance)
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= distance, 1))
    found = zip(np.searchsorted(prints, a), np.searchsorted(prints, b))
    assert smallest_reachable(len(prints), found) == smallest_reachable(len(prints), near)


def test_crowded_buckets_lose_no_link(spark):
    source = np.random.default_rng(6)
    prints = np.unique(np.uint64(1 << 40) ^ np.bitwise_or.reduce(np.uint64(1) << source.integers(0, 64, (800, 3), np.uint64), axis=1))
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "simhash BIGINT")
    edges = simhash.near_links(rows, part_size=50).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1))
    assert smallest_reachable(len(prints), [(place[e.a], place[e.b]) for e in edges]) == smallest_reachable(len(prints), near)


def test_near_duplicate_groups(spark, data_dir):
    rows = simhash.group_near_duplicates(spark, data_dir).orderBy("doc_id").collect()
    texts = dict(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect())
    prints = np.array([simhash.text_fingerprint(texts[r.doc_id].encode()) for r in rows], np.uint64)
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1))
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in smallest_reachable(len(rows), near)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "One  two\tthree four\x0bÉ one two three"
    words = "one two three four É one two three".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text.encode()) == bits
    assert simhash.text_fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.text_fingerprint(b" \n") == 0


def test_one_row_of_each_group_stays(spark):
    text = "a text that several rows share word for word"
    rows = [(3, text), (3, text), (2, text), (None, text), (9, "quite another text about something else"), (5, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id BIGINT, text STRING, simhash STRING")
    kept = simhash.keep_one_of_each_group(docs.drop("simhash")).collect()
    assert sorted(r.doc_id for r in kept) == [2, 4, 9]
    assert simhash.keep_one_of_each_group(docs.drop("simhash").limit(0)).count() == 0


# Questions made up for the test.
QUESTION = "If Alice buys 3 apples and Bob buys 5 pears at noon, how many pieces of fruit do Alice and Bob have in total today?"


def test_leaks_are_found_with_changed_values(spark):
    changed = QUESTION.replace("Alice", "Carol").replace("Bob", "Dave").replace("3", "17").replace("5", "29")
    inconsistent = changed.replace("do Carol and Dave", "do Erin and Frank")
    texts = [QUESTION, "Words before. " + changed + " And after.", inconsistent, QUESTION.upper(), None, "", "two words", "two words more", QUESTION[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, "Two words!"), (3, None), (4, "")], "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 1), (3, 1), (6, 2)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {2, 4, 5, 7, 8}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    return {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(docs, benchmark).collect()}


def test_leaks_with_changed_names_at_sentence_starts(spark):
    item = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have now?"
    renamed = item.replace("Tom", "Ann")
    texts = [renamed, "A heading\n" + renamed, item.lower(), item.upper(), "Tom has 3 apples. Ann sells pears and plums at the market."]
    assert leaks(spark, texts, [item, item.lower()]) == {(0, 0): 1, (1, 0): 1, (2, 0): 1, (2, 1): 1, (3, 0): 1, (3, 1): 1}


def test_a_conflicting_value_costs_only_its_own_windows(spark):
    names = (
        "When the long day at the market was over Alice counted the coins in the old wooden box, and then Alice walked "
        "slowly along the river to the house where Alice kept the rest of the savings for a new roof."
    )
    numbers = "At the market a basket holds 2 apples and 2 pears, so how many pieces of fruit are there in the basket?"
    edited = names.replace("where Alice", "where Alicia")
    texts = [edited, numbers.replace("2 apples", "3 apples").replace("2 pears", "5 pears"), edited.replace("Alice", "Carol")]
    n_windows = len(names.split()) - 4
    found = leaks(spark, texts, [names, numbers])
    assert found == {(0, 0): 1 - 5 / n_windows, (1, 1): 1, (2, 0): 1 - 5 / n_windows}


def test_short_questions_are_found_inside_longer_texts(spark):
    items = ["What is the capital of France today?", "Who wrote Hamlet?", "Name the longest river that flows through Paris."]
    texts = [f"Quiz\n{items[0]}", f"A quiz {items[0].lower()} And an answer.", f"First. {items[1]} Next.", "Who wrote it? Hamlet?", f"Quiz {items[2]}"]
    assert leaks(spark, texts, items) == {(0, 0): 1, (1, 0): 1, (2, 1): 1, (4, 2): 1}


def test_names_and_numbers_alone_are_compared_word_for_word(spark):
    items = ["Gone Girl Author Gillian Flynn", "1 1 2 3 5", " ".join(str(n) for n in range(60)) + " is a list of how many numbers in all?"]
    texts = [
        "A walk near the New York City Police Department.", "17 2 99 4 5 6", " ".join(str(n * 7 % 1_000) for n in range(20_000)),
        "Gone Are The Good Days of old.", "The answer was gone girl author Gillian Flynn again", "Say 1 1 2 3 5 aloud", items[2],
    ]
    assert leaks(spark, texts, items) == {(4, 0): 1, (5, 1): 1, (6, 2): 1}


def test_leaks_of_documents_equal_verbatim_search(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    plain = lambda t: " ".join(t.lower().split())
    expected = {(d.doc_id, i.item_id) for d in texts for i in items if plain(i.text) in plain(d.text)}
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_leaks(spark, data_dir).collect()}
    assert expected and expected <= found and len(found - expected) <= len(expected) // 4


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1_000, 4_097])
def test_permutation_hits_every_slot_once(size):
    slots = training_order.permute(np.arange(size), size)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 3:
        assert (slots != training_order.permute(np.arange(size), size, key=1)).any()


def test_shards_hold_all_tokens_in_slot_order(spark, tmp_out):
    import tiktoken

    ranks = training_order.load_ranks()
    end = max(ranks.values()) + 1
    encoding = tiktoken.Encoding("test", pat_str=training_order.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [f"document number {i} " * (i % 17) for i in range(300)] + [None, "", "long words " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(3)
    path = os.path.join(tmp_out, "order")
    packed = training_order.pack_sequences(docs, ranks, sequence_tokens=64)
    index = training_order.write_in_order(packed, path, sequence_tokens=64, shard_sequences=100).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    stored = list(training_order.read_sequences(path))
    assert all((a == b).all() for a, b in zip(training_order.read_sequences(path, 150), stored[150:], strict=True))
    in_text_order = sorted(zip(index, stored), key=lambda pair: pair[0].sequence_id)
    stream = np.concatenate([tokens[: row.n_tokens] for row, tokens in in_text_order]).tolist()
    found, start = [], 0
    for at, token in enumerate(stream):
        if token == end:
            found.append(tuple(stream[start:at]))
            start = at + 1
    assert sorted(found) == sorted(tuple(encoding.encode_ordinary(t or "")) for t in texts)


def test_long_white_space_is_encoded_as_one_piece(monkeypatch):
    import tiktoken

    ranks = training_order.load_ranks()
    plain = tiktoken.Encoding("test", pat_str=training_order.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    monkeypatch.setattr(training_order, "LONG_RUN", 3)
    encode = training_order.make_encode(ranks)
    for run in ("   ", "\n\n\n\n", " \t\u3000 \n", "\x85\xa0  ", " \x1c  \x1f   ", "\r\n" * 5):
        for text in (run, "a" + run, run + "a", f"a{run}b{run}1{run}!", f"a {run}", f"{run}\x1c", f"é{run}'s"):
            assert encode(text) == plain(text), text
    monkeypatch.undo()
    encode = training_order.make_encode(ranks)
    for space in " \n":
        tokens = encode("a" + space * 1_000_000 + "b")
        assert tiktoken.Encoding("back", pat_str=".", mergeable_ranks=ranks, special_tokens={}).decode(tokens) == "a" + space * 1_000_000 + "b"


def test_shards_of_an_empty_table_and_of_a_used_folder(spark, tmp_out):
    docs = spark.createDataFrame([(1, "some words")], "doc_id BIGINT, text STRING")
    ranks, path = training_order.load_ranks(), os.path.join(tmp_out, "order")
    assert training_order.write_in_order(training_order.pack_sequences(docs.limit(0), ranks), os.path.join(tmp_out, "empty")).count() == 0
    assert list(training_order.read_sequences(os.path.join(tmp_out, "empty"))) == []
    packed = training_order.pack_sequences(docs, ranks)
    assert training_order.write_in_order(packed, path).count() == 1
    with pytest.raises(FileExistsError):
        training_order.write_in_order(packed, path)


def test_placement_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    owner = sharding.fill_table(names, 10_007)
    counts = np.bincount(owner)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_table(names[:-1], 10_007)
    assert (owner[owner < 9] != fewer[owner < 9]).mean() < 0.1
    for shards, size in ((names, 10_000), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            sharding.fill_table(shards, size)


def test_every_row_gets_one_shard(spark, tmp_out):
    rows = [(i % 50, f"text {i}", "old") for i in range(500)] + [(None, f"text {i}", "old") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, shard STRING")
    placed = sharding.place_documents(docs, ["a", "b", "c"], 101)
    written = sharding.write_shards(placed, os.path.join(tmp_out, "shards"))
    assert written.count() == 1_000 and {r.shard for r in written.select("shard").distinct().collect()} == {"a", "b", "c"}
    assert placed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def best_by_brute_force(ids, codes, query, k):
    scores = codes @ codes[query]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]]
    return [(int(ids[i]), int(scores[i])) for i in order[:k]]


def test_top_k_equals_brute_force(spark):
    source = np.random.default_rng(8)
    values = source.normal(size=(700, 12)).astype(np.float32)
    values[100:200] = values[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1_000, None), (1_050, [1.0, None]), (1_100, [float("nan")] * 12), (1_150, [float("inf")] * 12), (None, [1.0] * 12), (1_200, [])]
    vectors = spark.createDataFrame(rows + rows[:50] + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = {}
    for r in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, part_values=150 * 12).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    codes = np.floor(256 * values.astype(float)).astype(np.int64)
    assert found == {q: best_by_brute_force(np.arange(700), codes, q, 5) for q in range(0, 700, 50)}
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = simhash.near_duplicate_groups(docs).select("component_id").distinct().count()
    leaked = decontaminate.find_benchmark_leaks(spark, data_dir).select("doc_id").distinct().count()
    encoded = corpus_pipeline.run(spark, data_dir)
    assert groups - leaked <= encoded.count() <= groups
    assert encoded.where("NOT round_trips OR size(token_ids) != n_tokens").count() == 0


def test_pipeline_stages_accept_odd_and_empty_tables(spark, data_dir):
    rows = [(1, None), (2, ""), (None, "words without an id are kept too"), (None, "words without an id are kept too"), (3, "more plain words")]
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[1:]:
            docs = stage(spark, docs, data_dir)
        docs.collect()
    assert corpus_pipeline.keep_known_languages(spark, odd, data_dir).count() == 0
