"""Agreement with MLlib's own implementations on small inputs."""

import numpy as np

from shelfrank.operators import topk
from shelfrank.sources.views import sql_over_views


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1, 5), (2, 0), (3, 4)], "user_id INT, rating INT")
    out = sql_over_views(spark, {"ratings": a}, "SELECT count(*) AS n FROM ratings WHERE rating != 0").first()
    assert out["n"] == 2
