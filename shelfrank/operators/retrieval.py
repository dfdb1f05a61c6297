"""Exact retrieval jobs over the saved factor tables.

``recommend_*`` rank books for readers by inner product; ``similar_*`` rank
neighbours of the same kind by cosine. All return long-form rows
``(query, rank, neighbour, score)`` with rank 1..k and ties to the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import duckdb_cosine, duckdb_dot
from shelfrank.operators.scoring import TEST_ROWS_SQL
from shelfrank.operators.topk import BROADCAST_LIMIT_BYTES, exact_top_k, top_k_excluding, top_k_hits


def recommend(readers: DataFrame, title_vectors: DataFrame, k: int = 500) -> DataFrame:
    """Top-k books per reader by inner product, shelved books included."""
    return exact_top_k(readers, title_vectors, k, "dot", "user_id", "book_id", ("user_id", "book_id"))


def recommend_for_readers(
    reader_ids: DataFrame, reader_vectors: DataFrame, title_vectors: DataFrame, k: int = 500
) -> DataFrame:
    """Top-k for the distinct readers in ``reader_ids`` that have vectors; others are ignored."""
    return recommend(_wanted(reader_ids, reader_vectors), title_vectors, k)


def recommend_hits(test_rows: DataFrame, reader_vectors: DataFrame, title_vectors: DataFrame, k: int = 500) -> DataFrame:
    """Of the lists of ``recommend_for_readers``, each first row and the books that the reader has in ``test_rows``.

    Ranking metrics of these rows are those of the whole lists.
    """
    return top_k_hits(_wanted(test_rows, reader_vectors), title_vectors, test_rows, k)


def _wanted(reader_ids: DataFrame, reader_vectors: DataFrame) -> DataFrame:
    return reader_vectors.join(reader_ids.select("user_id").distinct(), "user_id", "left_semi")


def recommend_unseen(reader_vectors: DataFrame, title_vectors: DataFrame, shelf_rows: DataFrame, k: int = 500) -> DataFrame:
    """Top-k books per reader leaving out every book with any shelf row for that reader."""
    return top_k_excluding(reader_vectors, title_vectors, shelf_rows.select("user_id", "book_id"), k)


def recommend_decoded(readers: DataFrame, title_vectors: DataFrame, reader_map: DataFrame, title_map: DataFrame, k: int = 500) -> DataFrame:
    """The lists of ``recommend`` with the original reader and book keys; a missing map row gives a null key.

    The maps have one row per id, so the left joins neither drop nor repeat rows. Readers
    bring their keys into the search, and book keys are broadcast up to a checked size, so
    that the lists themselves are not shuffled.
    """
    users = reader_map.select(F.col("user_id_csv").alias("user_id"), F.col("user_id").alias("user_key"))
    books = title_map.select(F.col("book_id_csv").alias("book_id"), F.col("book_id").alias("book_key"))
    books = books.join(title_vectors.select("book_id"), "book_id", "left_semi")
    size = books.agg(F.sum(F.coalesce(F.octet_length("book_key"), F.lit(0)) + 32)).first()[0] or 0
    recs = exact_top_k(readers.join(users, "user_id", "left"), title_vectors, k, "dot", "user_id", "book_id", ("user_id", "book_id"), "user_key")
    return recs.join(F.broadcast(books) if size <= BROADCAST_LIMIT_BYTES else books, "book_id", "left").select(
        "user_id", "user_key", "rank", "book_id", "book_key", "score"
    )


def similar(vectors: DataFrame, id_col: str, k: int = 500) -> DataFrame:
    """Top-k neighbours of every vector among all vectors of the table, itself included."""
    return exact_top_k(vectors, vectors, k, "cosine", id_col, id_col, ("query_id", "neighbor_id"))


def _top_sql(pairs: str, q: str, i: str, k: int, out_q: str, out_i: str) -> str:
    return f"""
    SELECT {q} AS {out_q}, rank::INT AS rank, {i} AS {out_i}, score FROM (
      SELECT *, row_number() OVER (PARTITION BY {q} ORDER BY score DESC, {i}) AS rank FROM ({pairs}) p)
    WHERE rank <= {k}"""


def recommend_sql(readers: str = "reader_vectors", k: int = 500) -> str:
    pairs = f"SELECT r.user_id, b.book_id, {duckdb_dot('r.features', 'b.features')} AS score FROM {readers} r, title_vectors b"
    return _top_sql(pairs, "user_id", "book_id", k, "user_id", "book_id")


RECOMMEND_ALL_READERS_SQL = recommend_sql()

RECOMMEND_READER_SUBSET_SQL = recommend_sql(
    f"(SELECT * FROM reader_vectors WHERE user_id IN (SELECT user_id FROM {TEST_ROWS_SQL} t))"
)

RECOMMEND_UNSEEN_BOOKS_SQL = _top_sql(
    f"""SELECT r.user_id, b.book_id, {duckdb_dot('r.features', 'b.features')} AS score
        FROM reader_vectors r, title_vectors b
        WHERE NOT EXISTS (SELECT 1 FROM shelf_interactions s WHERE s.user_id = r.user_id AND s.book_id = b.book_id)""",
    "user_id", "book_id", 500, "user_id", "book_id",
)

DECODE_RECOMMENDATIONS_SQL = f"""
SELECT r.user_id, m.user_id AS user_key, r.rank, r.book_id, t.book_id AS book_key, r.score
FROM ({RECOMMEND_ALL_READERS_SQL}) r LEFT JOIN reader_map m ON r.user_id = m.user_id_csv
LEFT JOIN title_map t ON r.book_id = t.book_id_csv
"""


def similar_sql(table: str, id_col: str, k: int = 500) -> str:
    pairs = f"SELECT a.{id_col} AS q, b.{id_col} AS n, {duckdb_cosine('a.features', 'b.features')} AS score FROM {table} a, {table} b"
    return _top_sql(pairs, "q", "n", k, "query_id", "neighbor_id")


EXACT_SIMILAR_READERS_SQL = similar_sql("reader_vectors", "user_id")
EXACT_SIMILAR_BOOKS_SQL = similar_sql("title_vectors", "book_id")


def to_nested(recs: DataFrame, query_col: str = "user_id", item_col: str = "book_id") -> DataFrame:
    """Long-form lists as one row per query with ``recommendations`` ARRAY<STRUCT<item, score>> in rank order.

    This is the shape MLlib's recommenders return; each row holds at most k entries.
    """
    grouped = recs.groupBy(query_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col(item_col).alias(item_col), "score"))).alias("_r")
    )
    return grouped.select(
        query_col, F.transform("_r", lambda x: F.struct(x[item_col].alias(item_col), x["score"].alias("score"))).alias("recommendations")
    )


def ranked_item_ids(nested: DataFrame, query_col: str = "user_id", item_col: str = "book_id") -> DataFrame:
    """(query, ranked ids) from nested lists, keeping rank order."""
    return nested.select(query_col, F.col(f"recommendations.{item_col}").alias("ranked"))
