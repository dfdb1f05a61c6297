"""Benchmark decontamination by template windows.

Words are canonicalised before they are compared: numbers, names and units become typed
placeholders, everything else is lower-cased and loses its punctuation. Five-word windows
of these templates are hashed and joined between documents and benchmark items, so a
question is found again after its numbers or names were changed.

A template match alone could be chance. The names and units behind the placeholders are
therefore compared along the matched stretch: each of the item stands for the one of the
document that it meets most often, and windows with another one do not count, unless it
is the item's own. Numbers are free, as equal numbers often count different things. An
item counts as leaked when the remaining windows cover at least ``MIN_CONTAINMENT`` of
its own.

Windows of little else than placeholders would match any list of names or numbers. With
fewer than ``MIN_LITERAL_WORDS`` spelt-out words, a window is therefore compared word for
word, and an item is judged by its other windows if it has any.

Short questions have few windows, and one lost window would hide them. They are also
looked up whole, as the sequence of all their lower-cased words.

A document is read once. A bitmap of all item windows, of fixed size whatever the size
of the benchmark, drops the windows that no item has before anything is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import document_key, read_documents, start_lean
from shelfrank.runtime import ship_by_value, work_dir
from shelfrank.sources.tables import read_table, write_table

ship_by_value(__name__)

WINDOW_WORDS = 5
MIN_LITERAL_WORDS = 2
MIN_CONTAINMENT = 0.8
#: Numbers of words of the items that are also looked up whole. One or two words are everyday phrases, not questions.
WHOLE_WORDS = range(3, 9)
BITMAP_BITS = 1 << 26
BITMAP_CHUNK = 1 << 15
#: Characters of text whose words are looked up together, and distinct words remembered.
BATCH_CHARS = 1 << 20
REMEMBERED = 1 << 17

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz "
    "gram grams pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons ms s sec second "
    "seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents dollar "
    "dollars euro euros usd eur percent degree degrees mph kmh watt watts volt volts joule joules".split()
)
PLAIN, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = range(4)
SENTENCE_ENDS = ".!?:;\"”»|"
WINDOW_SCHEMA = "doc_key BIGINT, window BIGINT, place INT, slots ARRAY<STRING>, whole INT, vague BOOLEAN"


class Words(dict):
    """Numbers the distinct words seen and keeps their hash, kind and whether a sentence ends there."""

    def __init__(self):
        self.cores: list[str] = []
        self.hashes: list[int] = []
        self.kinds: list[int] = []
        self.ends: list[bool] = []

    def __missing__(self, word: str) -> int:
        core = EDGES.sub("", word)
        lowered = core.lower()
        if NUMBER.fullmatch(core):
            kind = NUMBER_SLOT
        elif lowered in UNITS:
            kind = UNIT_SLOT
        elif core[:1].isupper() and not core.isupper():
            kind = NAME_SLOT
        else:
            kind = PLAIN
        self.cores.append(lowered)
        self.hashes.append(hash_word(lowered) if core else 0)
        self.kinds.append(kind)
        self.ends.append(word[-1] in SENTENCE_ENDS)
        self[word] = len(self.cores) - 1
        return self[word]


def hash_word(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) | 1


def word_sequences(owner: np.ndarray, plain: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where sequences of that many words start, and their hashes; ``plain`` has those of the words."""
    sequence = np.zeros(len(plain), np.uint64)
    for length in range(1, min(max(lengths, default=0), len(plain)) + 1):
        sequence = (sequence[: len(plain) - length + 1] ^ plain[length - 1 :]) * np.uint64(0xC4CEB9FE1A85EC53)
        sequence ^= sequence >> np.uint64(33)
        if length in lengths:
            opens = np.flatnonzero(owner[: len(sequence)] == owner[length - 1 :])
            yield length, opens, sequence[opens]


def template_windows(texts: list[str], words: Words, every_reading: bool, lengths: Iterable[int] = ()) -> tuple[np.ndarray, ...]:
    """Windows of all texts: text index, place in the text, hash, and the words, kinds and spelt-out words behind them.

    Then come word sequences of the given ``lengths``, with their length; it is 0 for
    windows. The last array is true for windows that say little without their names and
    numbers. With ``every_reading`` they are only those that make up a whole text.

    A capitalised word is a name or an ordinary word, and at the start of a sentence
    nothing tells which. Windows with such a word therefore come twice: with these words
    as placeholders and with them spelt out. With ``every_reading`` a window comes once
    for each choice of capitalised words to spell out. A text with fewer words than a
    window is one window as a whole; words without a letter or digit are skipped. A
    sentence also starts after a line break.
    """
    split = [t.replace("\n", " | ").split() for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
    codes = np.fromiter((words[w] for s in split for w in s), np.int64, len(owner))
    hashes, kinds, ends = np.array(words.hashes, np.uint64), np.array(words.kinds, np.int8), np.array(words.ends, bool)
    starts_sentence = np.ones(len(codes), bool)
    starts_sentence[1:] = (owner[1:] != owner[:-1]) | ends[codes[:-1]]
    real = hashes[codes] != 0 if len(codes) else np.zeros(0, bool)
    owner, codes, starts_sentence = owner[real], codes[real], starts_sentence[real]
    if not len(codes):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none, none, none, none, none, none, none.astype(bool)
    kind, plain = kinds[codes], hashes[codes]
    symbol = np.where(kind == PLAIN, plain, kind.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    place = np.arange(len(codes)) - first[owner]
    size = np.minimum(count, WINDOW_WORDS)
    opens = np.flatnonzero(place <= (count - size)[owner])
    # One bit for each word of a window that may be spelt out.
    unsure = (kind == NAME_SLOT) & (starts_sentence | every_reading)
    choices, placeholders = np.zeros(len(opens), np.int64), np.zeros(len(opens), np.int64)
    for step in range(WINDOW_WORDS):
        at, inside = np.minimum(opens + step, len(codes) - 1), step < size[owner[opens]]
        choices |= (unsure[at] & inside).astype(np.int64) << step
        placeholders |= ((kind[at] != PLAIN) & inside).astype(np.int64) << step
    if every_reading:
        chosen, spelt = np.nonzero((np.arange(1 << WINDOW_WORDS) & ~choices[:, None]) == 0)
    else:
        doubled = np.flatnonzero(choices)
        chosen, spelt = np.r_[np.arange(len(opens)), doubled], np.r_[np.zeros(len(opens), np.int64), choices[doubled]]
    opens, placeholders = opens[chosen], placeholders[chosen]
    sizes = size[owner[opens]]
    vague = sizes - np.bitwise_count(placeholders) < MIN_LITERAL_WORDS
    spelt = np.where(sizes - np.bitwise_count(placeholders & ~spelt) < MIN_LITERAL_WORDS, (1 << WINDOW_WORDS) - 1, spelt)
    window = np.zeros(len(opens), np.uint64)
    for step in range(WINDOW_WORDS):
        at = np.minimum(opens + step, len(codes) - 1)
        following = np.where(spelt >> step & 1, plain[at], symbol[at])
        window = (window ^ np.where(step < sizes, following, 0)) * np.uint64(0xFF51AFD7ED558CCD)
        window ^= window >> np.uint64(33)
    rows = [(opens, window, sizes, spelt, np.zeros_like(opens), vague)]
    for length, at, sequence in word_sequences(owner, plain, lengths):
        kept = count[owner[at]] == length if every_reading else slice(None)
        no_slots = np.zeros_like(at[kept])
        rows.append((at[kept], sequence[kept], no_slots, no_slots, no_slots + length, no_slots > 0))
    opens, window, sizes, spelt, whole, vague = (np.concatenate(column) for column in zip(*rows))
    return owner[opens], place[opens], window, opens, sizes, codes, kind, spelt, whole, vague


def _windows(docs: DataFrame, every_reading: bool, lengths: Iterable[int], bitmap=None) -> DataFrame:
    """Windows and word sequences of ``doc_key, text`` rows; with a broadcast bitmap, only those it holds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_lean()
        known = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        words = Words()
        for batch in batches:
            low = 0
            sizes = np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            while low < batch.num_rows:
                done = sizes[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(sizes, done + BATCH_CHARS)))
                texts = [t or "" for t in batch["text"].slice(low, high - low).to_pylist()]
                if len(words) > REMEMBERED:
                    words = Words()
                owner, place, window, opens, size, codes, kind, spelt, whole, vague = template_windows(
                    texts, words, every_reading, lengths
                )
                if known is not None:
                    bit = window & np.uint64(BITMAP_BITS - 1)
                    hit = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    owner, place, window, opens, size, spelt, whole, vague = (
                        a[hit] for a in (owner, place, window, opens, size, spelt, whole, vague)
                    )
                slots = [
                    [words.cores[codes[o + i]] if kind[o + i] >= NAME_SLOT and not p >> i & 1 else None for i in range(s)]
                    for o, s, p in zip(opens.tolist(), size.tolist(), spelt.tolist())
                ]
                keys = batch["doc_key"].slice(low, high - low).take(pa.array(owner))
                columns = [
                    keys, pa.array(window.view(np.int64)), pa.array(place.astype(np.int32)),
                    pa.array(slots, pa.list_(pa.string())), pa.array(whole.astype(np.int32)), pa.array(vague),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_key", "window", "place", "slots", "whole", "vague"])
                low = high

    return docs.select("doc_key", "text").mapInArrow(find, WINDOW_SCHEMA)


def _bitmap(windows: DataFrame) -> bytes:
    """One bit for the low bits of each window hash; its size does not depend on the windows."""
    bit = F.col("window").bitwiseAND(BITMAP_BITS - 1)
    chunks = (
        windows.select(F.shiftright(bit, 15).alias("chunk"), bit.bitwiseAND(BITMAP_CHUNK - 1).alias("position"))
        .groupBy("chunk").agg(F.bitmap_construct_agg("position").alias("bits"))
    )
    whole = bytearray(BITMAP_BITS // 8)
    for row in chunks.toLocalIterator():
        whole[row["chunk"] * BITMAP_CHUNK // 8 : (row["chunk"] + 1) * BITMAP_CHUNK // 8] = row["bits"]
    return bytes(whole)


def _consistent_places(matches: str) -> Column:
    """Places of the windows of a stretch whose names and units agree with the rest of it."""
    pairs = F.flatten(F.col(matches)["pairs"])
    kinds = F.array_distinct(pairs)
    counted = F.transform(
        kinds, lambda k: F.struct(F.size(F.filter(pairs, lambda p: p == k)).alias("uses"), k["item_slots"].alias("item"), k["slots"].alias("doc"))
    )
    conflicts = F.filter(
        counted,
        lambda k: (k["item"] != k["doc"]) & F.exists(counted, lambda other: (other["item"] == k["item"]) & (other > k)),
    )
    refused = F.transform(conflicts, lambda k: F.struct(k["item"].alias("item_slots"), k["doc"].alias("slots")))
    agreeing = F.filter(matches, lambda m: ~F.arrays_overlap(m["pairs"], refused))
    clear = F.size(kinds) == F.size(F.array_distinct(pairs["item_slots"]))
    return F.when(clear, F.col(matches)["item_place"]).otherwise(agreeing["item_place"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment, doc_key`` for every document that holds a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Null and wordless texts never match. An
    item of one or two words matches only texts of the same length.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("doc_key")).distinct()
    # With their names spelt out, items are also found in texts in capitals, which have no recognisable names.
    windows = _windows(items, True, WHOLE_WORDS).distinct()
    sizes = windows.groupBy("doc_key", "whole").agg(
        F.countDistinct(F.when(~F.col("vague"), F.col("place"))).alias("n_clear"), F.countDistinct("place").alias("n_places")
    )
    windows = windows.join(sizes, ["doc_key", "whole"]).where("NOT vague OR n_clear = 0").checkpoint()
    lengths = [r["whole"] for r in windows.where("whole > 0").select("whole").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(_bitmap(windows))
    items = items.select("item_id", F.col("doc_key").alias("item_key"))
    wanted = windows.select(
        F.col("doc_key").alias("item_key"), "window", "whole", F.when(F.col("n_clear") > 0, F.col("n_clear")).otherwise(F.col("n_places")).alias("n_windows"),
        F.col("place").alias("item_place"), F.col("slots").alias("item_slots"),
    )
    keyed = docs.select("doc_id", "text").withColumn("doc_key", document_key())
    found = _windows(keyed.select("doc_key", "text"), False, lengths, bitmap).join(wanted, ["window", "whole"])
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"].isNotNull())
    stretches = found.groupBy("doc_key", "item_key", "whole", "n_windows", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set(F.struct("item_place", pairs.alias("pairs"))).alias("matches")
    )
    covered = (
        stretches.select("doc_key", "item_key", "whole", "n_windows", F.explode(_consistent_places("matches")).alias("place")).distinct()
        .groupBy("doc_key", "item_key", "whole", "n_windows").count()
        .groupBy("doc_key", "item_key").agg(F.max(F.col("count") / F.col("n_windows")).alias("containment"))
        .where(F.col("containment") >= min_containment)
    )
    ids = keyed.select("doc_key", "doc_id").distinct()
    return covered.join(items, "item_key").join(ids, "doc_key").select("doc_id", "item_id", "containment", "doc_key")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, min_containment).select(F.col("doc_key").alias("_key")).distinct()
    # A written table has a known size: where it is small it is broadcast, and no text is shuffled.
    leaked = write_table(leaked, work_dir(docs.sparkSession, "leaks"))
    return docs.withColumn("_key", document_key()).join(leaked, "_key", "left_anti").drop("_key")


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with changed numbers and names."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    return find_leaks(docs, read_table(spark, base_dir, "benchmark", ["item_id", "text"])).select("doc_id", "item_id", "containment")
