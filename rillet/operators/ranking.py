"""Ordered results and top-n with ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank", start: int = 0) -> DataFrame:
    """``n`` rows in ``order`` after skipping ``start``, with their 1-based position.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own top ``n`` and only those reach the final merge, so nothing is sorted
    in full.  The rank is then numbered over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(start + n)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) > start) if start else ranked


def top_n_per(df: DataFrame, keys: list[str], n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group of ``keys`` in ``order``, with their 1-based position.

    A filter on the position of a window lets every task drop all but its own first ``n``
    rows per group before the shuffle, so that few but large groups cost little.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    return df.withColumn(rank_col, position).where(F.col(rank_col) <= n)
