"""Ordered operations within groups that may be very large.

A window partitioned by a group key sends the whole group to one task.  Here
the order column is cut into buckets of ``2^bucket_bits`` consecutive values
and windows run per (group, bucket); the few rows that need a neighbour from
an earlier bucket get it from a per-(group, bucket) summary, which is small
(one row per bucket).  A group holding a third of all rows is thus spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 20


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str],
                  bucket_bits: int = DEFAULT_BUCKET_BITS, prefix: str = "prev_") -> DataFrame:
    """``df`` plus ``prev_<c>`` for every ``c`` in ``cols``: that column's value on the
    row just before, in ``order`` (a unique integer per group), within the same group;
    null on a group's first row.
    """
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order), bucket_bits))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    local = bucketed.select("*", F.row_number().over(in_bucket).alias("_rn"),
                            *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in cols])
    tails = (bucketed.groupBy(*keys, "_bucket")
             .agg(F.max_by(F.struct(*cols), order).alias("_tail")))
    per_group = Window.partitionBy(*keys).orderBy("_bucket")
    carried = tails.select(*keys, "_bucket", F.lag("_tail").over(per_group).alias("_carry"))
    joined = local.join(carried, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
          for c in cols])


def with_running(df: DataFrame, keys: list[str], order: str, sums: dict[str, str] | None = None,
                 lasts: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
                 bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``df`` plus running values per group in ``order`` (each row included).

    ``sums`` maps an output name to a numeric column: its running total.
    ``lasts`` maps an output name to a column: its last non-null value so far.
    ``maxes`` maps an output name to a column: its running maximum.
    With no ``keys`` the whole table is one group, still split by bucket.
    Rows are processed per (group, order bucket); each bucket starts from the
    totals and last values of the group's earlier buckets, taken from a
    per-bucket summary, so hot groups are split like in ``with_previous``.
    """
    sums, lasts, maxes = sums or {}, lasts or {}, maxes or {}
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order), bucket_bits))
    upto = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.select(
        "*",
        *[F.sum(c).over(upto).alias(f"_sum_{n}") for n, c in sums.items()],
        *[F.last(c, ignorenulls=True).over(upto).alias(f"_last_{n}") for n, c in lasts.items()],
        *[F.max(c).over(upto).alias(f"_max_{n}") for n, c in maxes.items()])
    summary = bucketed.groupBy(*keys, "_bucket").agg(
        F.lit(0).alias("_dummy"),
        *[F.sum(c).alias(f"_tot_{n}") for n, c in sums.items()],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_tail_{n}") for n, c in lasts.items()],
        *[F.max(c).alias(f"_top_{n}") for n, c in maxes.items()])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_carry_sum_{n}") for n in sums],
        *[F.last(f"_tail_{n}", ignorenulls=True).over(before).alias(f"_carry_last_{n}") for n in lasts],
        *[F.max(f"_top_{n}").over(before).alias(f"_carry_max_{n}") for n in maxes])
    joined = local.join(carried, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_carry_sum_{n}") + F.coalesce(F.col(f"_sum_{n}"), F.lit(0))).alias(n) for n in sums],
        *[F.coalesce(F.col(f"_last_{n}"), F.col(f"_carry_last_{n}")).alias(n) for n in lasts],
        *[F.greatest(F.col(f"_max_{n}"), F.col(f"_carry_max_{n}")).alias(n) for n in maxes])
