"""Keyed pseudo-random draws that do not depend on partitioning.

A draw for salt ``s`` and key values ``a, b, ...`` is the first 8 hex digits of the
lower-case MD5 of the text ``s:<seed>:a:b...`` read as an unsigned 32-bit integer and
divided by 2^32. The same key always draws the same number, so splits and samples are
reproducible on any cluster layout, and rows sharing a key always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_draw(salt: str, seed: int, *keys: str | Column) -> Column:
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def duckdb_draw(salt: str, seed: int, *keys: str) -> str:
    """The same draw as DuckDB SQL text, for reference queries."""
    text = " || ':' || ".join([f"'{salt}:{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0)"
