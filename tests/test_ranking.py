"""Top-n with ranks and a start offset.

Every table built in this file is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators.ranking import top_n


def test_top_n_ranks_ties_and_offset(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1), ("e", 3)], "area string, num long")
    order = [F.col("num").desc(), F.col("area").asc()]
    assert [(r.rank, r.area) for r in top_n(df, 3, order).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]
    assert [(r.rank, r.area) for r in top_n(df, 2, order, start=2).orderBy("rank").collect()] == [(3, "b"), (4, "e")]
    assert top_n(df, 10, order).count() == 5
