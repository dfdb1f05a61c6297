"""Token sequences in training order, as binary shards.

Documents are tokenised and packed into sequences of equal length, with an end token
behind each document. A keyed Feistel network permutes the sequence numbers: it maps a
power-of-four range onto itself, and a number that falls outside the real range is
mapped again until it lies inside. So every sequence gets one global slot, no slot stays
empty, and the order can be recomputed from the key alone.

A shard holds a fixed number of consecutive slots, and each slot takes the same number
of bytes. A reader therefore finds slot ``s`` by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import base64
import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import read_documents
from shelfrank.runtime import checkpoint_dir, ship_by_value, work_dir

ship_by_value(__name__)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks ahead from white space and fails on runs of about a million characters.
#: Runs above this length are cut out and encoded by themselves, as the one piece they are.
LONG_RUN = 10_000
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEQUENCE_TOKENS = 2_048
SHARD_SEQUENCES = 8_192
#: Sequences that a task gathers before it passes them on.
SEQUENCES_AT_ONCE = 128
ORDER_KEY = 20_240_229
ROUNDS = 6
TOKEN_TYPE = "<u2"
INDEX_SCHEMA = "slot BIGINT, shard INT, byte_offset BIGINT, sequence_id BIGINT, first_doc_id BIGINT, n_tokens INT, crc32 BIGINT"


def permute(numbers: np.ndarray, size: int, key: int = ORDER_KEY) -> np.ndarray:
    """Slots of ``numbers``: a keyed permutation of ``0 .. size - 1``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = np.asarray(numbers, np.uint64).copy()
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        slots[outside] = (left << half) | right
        outside = outside[slots[outside] >= size]
    return slots.astype(np.int64)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def make_encode(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """The function from a text to its token ids."""
    import tiktoken

    words = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    spaces = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    # The last character of a run belongs to what follows it, unless the text ends there.
    long_run = re.compile(f"[{WHITE_SPACE}]{{{LONG_RUN},}}(?:\\Z|(?=[{WHITE_SPACE}]))")

    def encode(text: str) -> list[int]:
        tokens, done = [], 0
        for run in long_run.finditer(text):
            tokens += words.encode_ordinary(text[done : run.start()]) + spaces.encode_ordinary(run[0])
            done = run.end()
        return tokens + words.encode_ordinary(text[done:])

    return encode


def pack_sequences(docs: DataFrame, ranks: dict[bytes, int], sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the documents of each input partition into sequences.

    Returns ``part, place, first_doc_id, n_tokens, tokens``. A document may span
    sequences. The last sequence of a partition is filled up with end tokens. Null and
    empty texts add only their end token. Ids must fit 16 bits.
    """
    end = max(ranks.values()) + 1
    if end >= 1 << 16:
        raise ValueError("the vocabulary does not fit 16-bit token ids")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encode(shared.value)
        waiting: list[np.ndarray] = []
        owners: list[tuple[int, int | None]] = []  # position in ``waiting`` where each document begins
        size = part = place = 0

        def cut(final: bool) -> pa.RecordBatch:
            """Turn the waiting tokens into sequences; only the final cut fills one up."""
            nonlocal waiting, owners, size, place
            tokens = np.concatenate(waiting)
            count = -(-size // sequence_tokens) if final else size // sequence_tokens
            done = count * sequence_tokens
            rows = np.r_[tokens[:done], np.full(max(0, done - size), end, TOKEN_TYPE)].reshape(count, sequence_tokens)
            begins = np.array([at for at, _ in owners])
            first = [owners[i][1] for i in np.searchsorted(begins, np.arange(count) * sequence_tokens, "right") - 1]
            sizes = np.minimum(sequence_tokens, size - np.arange(count) * sequence_tokens)
            columns = [
                pa.array([part] * count, pa.int32()), pa.array(range(place, place + count), pa.int64()), pa.array(first, pa.int64()),
                pa.array(sizes, pa.int32()), pa.array([row.tobytes() for row in rows], pa.binary()),
            ]
            last = int(np.searchsorted(begins, done, "right")) - 1
            owners = [(max(0, at - done), doc_id) for at, doc_id in owners[last:]]
            waiting, size, place = [tokens[done:].copy()], max(0, size - done), place + count
            return pa.RecordBatch.from_arrays(columns, ["part", "place", "first_doc_id", "n_tokens", "tokens"])

        for batch in batches:
            for number, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                part = number.as_py()
                owners.append((size, doc_id.as_py()))
                waiting.append(np.array([*encode(text.as_py() or ""), end], TOKEN_TYPE))
                size += len(waiting[-1])
                if size >= SEQUENCES_AT_ONCE * sequence_tokens:
                    yield cut(final=False)
        if size:
            yield cut(final=True)

    numbered = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return numbered.mapInArrow(pack, "part INT, place BIGINT, first_doc_id BIGINT, n_tokens INT, tokens BINARY")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    local = path.removeprefix("file:")
    if local.startswith("/"):
        return fs.LocalFileSystem(), "/" + local.lstrip("/")
    return fs.FileSystem.from_uri(path)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_in_order(
    sequences: DataFrame, path: str, key: int = ORDER_KEY, sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write packed sequences as shards under ``path`` and return one index row per slot.

    A task writes a shard under a name of its own and then renames it, so a repeated
    task leaves whole files only. ``order.json`` holds what a reader needs. A folder that
    already holds shards is refused with ``FileExistsError``: their order is another one.
    """
    spark = sequences.sparkSession
    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    if any(f.base_name.startswith(("shard-", ".shard-")) or f.base_name == "order.json" for f in store.get_file_info(fs.FileSelector(folder))):
        raise FileExistsError(f"{path} already holds shards; write to a new folder")
    checkpoint_dir(spark)
    sequences = sequences.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["part"]: r["count"] for r in sequences.groupBy("part").count().collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    @F.arrow_udf("struct<sequence_id: bigint, slot: bigint>")
    def place(part: pa.Array, at: pa.Array) -> pa.Array:
        ids = np.array([before[p] for p in part.to_pylist()], np.int64) + at.to_numpy()
        return pa.StructArray.from_arrays([pa.array(ids), pa.array(permute(ids, total, key))], ["sequence_id", "slot"])

    stride = sequence_tokens * np.dtype(TOKEN_TYPE).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        shard, file, name = None, None, ""

        def finish() -> None:
            file.close()
            target = f"{folder}/{shard_name(shard)}"
            if store.get_file_info(target).type == fs.FileType.NotFound:
                store.move(name, target)
            else:
                store.delete_file(name)

        for batch in batches:
            tokens = batch["tokens"].to_pylist()
            for now, row in zip(batch["shard"].to_pylist(), tokens):
                if now != shard:
                    if file:
                        finish()
                    shard, name = now, f"{folder}/.{shard_name(now)}.{uuid.uuid4().hex}"
                    file = store.open_output_stream(name)
                file.write(row)
            sums = pa.array([zlib.crc32(row) for row in tokens], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("slot", "shard", "byte_offset", "sequence_id", "first_doc_id", "n_tokens")), sums],
                ["slot", "shard", "byte_offset", "sequence_id", "first_doc_id", "n_tokens", "crc32"],
            )
        if file:
            finish()

    slotted = sequences.withColumn("placed", place("part", "place")).select("placed.*", "first_doc_id", "n_tokens", "tokens")
    dealt = slotted.withColumns(
        {
            "shard": F.floor(F.col("slot") / shard_sequences).cast("int"),
            "byte_offset": F.col("slot") % shard_sequences * stride,
        }
    )
    shards = max(1, -(-total // shard_sequences))
    index = dealt.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").mapInArrow(write, INDEX_SCHEMA).checkpoint()
    sequences.unpersist()
    with store.open_output_stream(f"{folder}/order.json") as file:
        about = {"sequences": total, "sequence_tokens": sequence_tokens, "shard_sequences": shard_sequences, "token_type": TOKEN_TYPE, "key": key}
        file.write(json.dumps(about).encode())
    return index


def read_sequences(path: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of slot ``start`` and all later ones."""
    store, folder = open_store(path)
    with store.open_input_stream(f"{folder}/order.json") as file:
        about = json.loads(file.read())
    stride = about["sequence_tokens"] * np.dtype(about["token_type"]).itemsize
    while start < about["sequences"]:
        shard, at = divmod(start, about["shard_sequences"])
        with store.open_input_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(at * stride)
            while row := file.read(stride):
                yield np.frombuffer(row, about["token_type"])
                start += 1


def order_documents(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokenise all documents, write them in training order, and return the index of the shards."""
    sequences = pack_sequences(read_documents(spark, base_dir, "doc_id", "text"), load_ranks(ranks_path))
    return write_in_order(sequences, work_dir(spark, "training-order"))
