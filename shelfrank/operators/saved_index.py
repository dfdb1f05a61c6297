"""A similarity index on disk that is searched where it lies and grows with new vectors.

The vectors are stored in one folder per hyperplane bucket. A search reads only the folders
its queries visit. New vectors are appended to their buckets; nothing is rebuilt.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.lsh import place_vectors, search_placed
from shelfrank.operators.topk import vector_stats
from shelfrank.sources.tables import write_table

#: 2^BITS folders.
BITS = 6
VECTORS_SCHEMA = "id BIGINT, features ARRAY<DOUBLE>, bucket BIGINT"


def create(vectors: DataFrame, id_col: str, path: str, n_bits: int = BITS, seed: int = 20) -> DataFrame:
    """Write the index of ``vectors (id_col, features)`` with its parameters to a new folder ``path``."""
    _, dim = vector_stats(vectors.select("features"))
    spark = vectors.sparkSession
    params = json.dumps({"n_bits": n_bits, "seed": seed, "dim": dim})
    write_table(spark.createDataFrame([(params,)], "params STRING").coalesce(1), f"{path}/params")
    return _write(vectors, id_col, path, json.loads(params))


def _write(vectors: DataFrame, id_col: str, path: str, params: dict) -> DataFrame:
    placed = place_vectors(vectors, id_col, params["n_bits"], params["seed"], params["dim"]).select(
        "id", F.col("features").cast("array<double>").alias("features"), "bucket"
    )
    # A crowded bucket is written by several tasks.
    spread = placed.repartition("bucket", F.pmod(F.xxhash64("id"), F.lit(8)))
    spread.write.mode("append").partitionBy("bucket").parquet(f"{path}/vectors")
    return indexed_vectors(vectors.sparkSession, path)


def read_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(f"{path}/params").first()["params"])


def indexed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(id, features, bucket) of every vector in the index."""
    return spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/vectors")


def add_vectors(vectors: DataFrame, id_col: str, path: str) -> DataFrame:
    """Append the vectors whose ids the index lacks; ids it holds keep their vector.

    A failed or repeated call can thus be run again without repeating an entry.
    """
    spark = vectors.sparkSession
    known = indexed_vectors(spark, path).select(F.col("id").alias(id_col))
    new = vectors.join(known, id_col, "left_anti").dropDuplicates([id_col])
    return _write(new, id_col, path, read_params(spark, path))


def search(queries: DataFrame, query_id: str, path: str, k: int, metric: str = "cosine") -> DataFrame:
    """Approximate top-k of the indexed vectors for each query: (q, rank, i, score) with exact scores."""
    spark = queries.sparkSession
    params = read_params(spark, path)
    items = indexed_vectors(spark, path)
    n_queries, n_items = queries.count(), items.count()
    if not n_queries or not n_items:
        return spark.createDataFrame([], "q BIGINT, rank INT, i BIGINT, score DOUBLE")
    placed = place_vectors(queries, query_id, params["n_bits"], params["seed"], params["dim"])
    return search_placed(placed, items, k, metric, params["n_bits"], params["dim"], n_queries, n_items, prune=True)
