import pytest
from pyspark.sql import functions as F

from shelfrank.operators import quality

# Raw export lines made up for the test: a header with a byte-order mark, clean rows,
# and one of each defect the export is known to carry.
LINES = [
    (1, "f.csv", "﻿user_id,book_id,is_read,rating,is_reviewed"),
    (2, "f.csv", "41,7300,1,4,0"),
    (3, "f.csv", "41,7301,1,4,0\r"),
    (4, "f.csv", " 42 , 7300 ,0,0,0"),
    (5, "f.csv", ""),
    (6, "f.csv", "\r"),
    (7, "f.csv", '43,7300,0,"3",0'),
    (8, "f.csv", "44,7300,1,5.0,0"),
    (9, "f.csv", "45,7300,1,７,0"),
    (10, "f.csv", "99999999999999999999,7300,1,1,0"),
    (11, "f.csv", "46,7300,1,2"),
    (12, "f.csv", "47,7300,1,2,0,1"),
    (13, "f.csv", "48,7300,1,7,0"),
    (14, "f.csv", "49,7300,n/a,2,0"),
    (15, "f.csv", "50,7300,1,-2,0"),
    (16, "f.csv", "41,7300,1,4,0"),
    (17, "f.csv", "user_id,book_id,is_read,rating,is_reviewed"),
    (18, "f.csv", "51,7302,0,1,0,52,7303,1,5,1,53,7304,0,0,0"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id BIGINT, source_file STRING, line STRING")


def test_validation_flags(spark):
    ddl = "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT, updated_at TIMESTAMP, loaded_at TIMESTAMP"
    rows = spark.createDataFrame([(1, 1, 2, 9, None, None, None), (1, 2, 1, 5, 0, None, None)], ddl)
    rows = rows.withColumn("updated_at", F.when(F.col("book_id") == 2, F.current_timestamp()))
    got = {r.book_id: (list(r.failed), r.valid) for r in quality.validate_rows(rows).collect()}
    assert got == {1: (["is_read", "rating", "is_reviewed", "updated_at"], False), 2: ([], True)}


def test_an_empty_vector_table_is_reported(spark):
    empty = spark.createDataFrame([], "id BIGINT, features ARRAY<FLOAT>")
    row = quality.vector_table_report(empty, "vectors").first()
    assert (row.table_name, row.n_rows, row.dimension, row.n_other_length) == ("vectors", 0, None, 0)
