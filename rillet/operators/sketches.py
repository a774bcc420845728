"""Bounded-memory estimates: distinct counts and frequent items.

Both are partial aggregates: every task folds its rows into a small sketch,
sketches merge in the final aggregation, and memory never depends on how many
rows (or how skewed) the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: Column, lg_nominal_entries: int = 16, strings: bool = False) -> Column:
    """Theta-sketch distinct count.

    Exact up to 2^lg_nominal_entries distinct values; beyond that the relative
    standard error is about 1 / sqrt(2^lg_nominal_entries) (0.4% at 16).
    The sketch skips empty strings, so for a string column (``strings=True``)
    the empty string is counted separately as one more value when present.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nominal_entries))
    if strings:
        estimate = estimate + F.coalesce(F.max(F.when(col == F.lit(""), F.lit(1))), F.lit(0))
    return estimate


def frequent_items(df: DataFrame, item: str, min_share: float, report_share: float,
                   max_tracked: int = 65_536) -> DataFrame:
    """``item, est`` for items whose estimated share of rows is at least ``report_share``.

    Uses Spark's ``approx_top_k`` frequent-items sketch: with ``max_tracked``
    counters the estimate of any count is within about 3.5 / max_tracked of
    the row total, so choosing ``report_share`` between ``min_share`` and the
    largest share that must be left out keeps both the recall and the
    precision guarantee.  At most ``1 / min_share`` items can qualify, so the
    sketch is asked for a few more than that.
    """
    k = int(2 / min_share) + 16
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.expr(f"approx_top_k(`{item}`, {k}, {max_tracked})").alias("top"))
    return (agg.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias(item), F.col("t.count").cast("double").alias("est"), "n")
            .where(F.col("est") >= F.lit(report_share) * F.col("n"))
            .drop("n"))
