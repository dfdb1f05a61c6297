"""Token counts with a shortcut for whole tokens.

Most words of a text are single tokens. Before any text is read, each vocabulary string
that starts a word is encoded once; those that come back as one token are proven, since
no merge crosses a pre-token. Counting then looks every pre-token up in that table, and
only the rest go through the tokenizer's merges, each distinct one once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import read_documents
from shelfrank.llm.pretokens import LONGEST_REMEMBERED, MARKER, REMEMBERED, PieceModel, load_model, split_text
from shelfrank.runtime import ship_by_value

ship_by_value(__name__)
ship_by_value("shelfrank.llm.pretokens")

CONTEXT_TOKENS = 4096


def merged_lengths(processor, pre_tokens: list[str]) -> list[int]:
    """Tokens of each pre-token by the tokenizer's own merges."""
    # The tokenizer puts a space before a text; a line feed keeps that from the pre-token.
    encoded = processor.encode(["\n" + t for t in pre_tokens], num_threads=1)
    return [len(ids) - 2 for ids in encoded]


def whole_tokens(model: PieceModel, processor) -> dict[str, int]:
    """Pre-tokens that encode alone as exactly one token, each with the count 1."""
    words = [p.replace(MARKER, " ") for p, kind in zip(model.pieces, model.kinds) if kind == "normal"]
    return {w: 1 for w, n in zip(words, merged_lengths(processor, words)) if n == 1}


def with_token_counts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``: tokens of the whole ``text`` without added special ones; null counts as empty."""
    from sentencepiece import SentencePieceProcessor

    proven = whole_tokens(model, SentencePieceProcessor(model_proto=model.proto))
    shared = docs.sparkSession.sparkContext.broadcast((model.proto, proven))

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto, single = shared.value
        processor = SentencePieceProcessor(model_proto=proto)
        known = dict(single)
        for texts in batches:
            counts = []
            for text in texts:
                pre_tokens = split_text(text.as_py() or "")
                lengths = list(map(known.get, pre_tokens, repeat(0)))
                if 0 in lengths:
                    rest = [t for t, n in zip(pre_tokens, lengths) if not n]
                    distinct = list(dict.fromkeys(rest))
                    merged = dict(zip(distinct, merged_lengths(processor, distinct)))
                    if len(known) + len(merged) > len(single) + REMEMBERED:
                        known = dict(single)
                    known.update((t, n) for t, n in merged.items() if len(t) <= LONGEST_REMEMBERED)
                    counts.append(sum(lengths) + sum(map(merged.__getitem__, rest)))
                else:
                    counts.append(sum(lengths))
            yield pa.array(counts, pa.int64())

    return docs.withColumn("n_tokens", count_tokens("text"))


def count_document_tokens(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = with_token_counts(read_documents(spark, base_dir, "doc_id", "text"), load_model(model_path))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
