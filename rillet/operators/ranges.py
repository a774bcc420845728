"""IP range rules: parsing, validation and the bucketed range join.

A rule covers the inclusive address range ``[start_num, end_num]`` and labels
it with a province and a city.  Joining hits to rules with a bare ``BETWEEN``
plans as a nested-loop join (hits x rules).  Here every rule is exploded over
the ``/16`` buckets it touches (``address >> 16``); a hit then equi-joins on its
own bucket and checks ``BETWEEN`` only against the few rules of that bucket.
Disjoint rules gain at most 65,536 extra rows in total, however many rules
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import with_previous, with_running

# Area label the area job gives to a hit that no rule covers ("unknown area").
UNKNOWN_AREA = "未知地域"

# Zero-based positions of the used fields in a '|'-separated rule line.
START_FIELD, END_FIELD, PROVINCE_FIELD, CITY_FIELD = 2, 3, 6, 7
MIN_FIELDS = 8
MAX_ADDRESS = 4294967295

DEFAULT_SHIFT = 16
# Bucketed rule rows up to which the rule side is broadcast (about 100 bytes
# each); above it the join shuffles on the bucket instead.
DEFAULT_BROADCAST_ROWS = 1_000_000


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\\|", -1)
    return lines.select(
        F.col("line_no"),
        F.size(parts).alias("n_fields"),
        F.get(parts, START_FIELD).alias("start_text"),
        F.get(parts, END_FIELD).alias("end_text"),
        F.get(parts, PROVINCE_FIELD).alias("province"),
        F.get(parts, CITY_FIELD).alias("city"),
    )


def load_rules(lines: DataFrame) -> DataFrame:
    """Typed rules ``line_no, start_num, end_num, province, city`` from rule lines.

    Empty fields stay empty strings and texts are kept exactly as written.
    A line with fewer than eight fields or a bound that is not a decimal
    integer fails the job when the rules are computed.
    """
    def is_bound(text: str) -> Column:
        return F.col(text).rlike("^[+-]?[0-9]+\\z") & F.col(text).try_cast("bigint").isNotNull()

    # The check is a filter, so it runs whichever columns are asked for.
    good = F.coalesce((F.col("n_fields") >= MIN_FIELDS) & is_bound("start_text") & is_bound("end_text"), F.lit(False))
    bad = F.raise_error(F.concat(F.lit("bad rule line "), F.col("line_no").cast("string"),
                                 F.lit(": need at least eight '|' fields with integer bounds")))
    return _fields(lines).where(F.when(good, F.lit(True)).otherwise(bad.cast("boolean"))).select(
        F.col("line_no"),
        F.col("start_text").try_cast("bigint").alias("start_num"),
        F.col("end_text").try_cast("bigint").alias("end_num"),
        F.col("province"),
        F.col("city"),
    )


def validate_rules(lines: DataFrame) -> DataFrame:
    """``line_no, reason`` for every rule line that breaks the range-table rules.

    Reasons: ``short`` (under eight fields), ``bad_bound`` (a bound that is not
    a decimal integer in 0..2^32-1), ``inverted`` (start above end) and
    ``overlap`` (shares an address with another line; both lines are listed).

    Overlaps are found without pairing rules: ranges are grouped by the
    ``/16`` bucket of their start and sorted inside it.  A range overlaps an
    earlier one when the largest end seen before it (inside the bucket, or in
    any lower bucket) reaches its start, and a later one when the next start
    (inside the bucket, or the smallest start of the next bucket) is within
    its end.  The per-bucket summary has at most 65,536 rows.
    """
    f = _fields(lines)
    short = F.col("n_fields") < MIN_FIELDS

    def valid_bound(text: str) -> Column:
        value = F.col(text).try_cast("bigint")
        return F.col(text).rlike("^[0-9]+\\z") & value.isNotNull() & (value <= MAX_ADDRESS)

    checked = f.select(
        "line_no",
        F.when(short, F.lit("short"))
         .when(~(valid_bound("start_text") & valid_bound("end_text")), F.lit("bad_bound"))
         .alias("early_reason"),
        F.col("start_text").try_cast("bigint").alias("s"),
        F.col("end_text").try_cast("bigint").alias("e"),
    )
    early = checked.where(F.col("early_reason").isNotNull()).select(
        "line_no", F.col("early_reason").alias("reason"))
    ranges = checked.where(F.col("early_reason").isNull())
    inverted = ranges.where(F.col("s") > F.col("e")).select("line_no", F.lit("inverted").alias("reason"))

    good = (ranges.where(F.col("s") <= F.col("e"))
            .withColumn("b", F.shiftright("s", DEFAULT_SHIFT)))
    by_bucket = Window.orderBy("b")
    summary = (good.groupBy("b").agg(F.max("e").alias("b_max_end"), F.min("s").alias("b_min_start"))
               .select("b",
                       F.max("b_max_end").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
                        .alias("lower_max_end"),
                       F.lead("b_min_start").over(by_bucket).alias("higher_min_start")))
    in_bucket = Window.partitionBy("b").orderBy("s", "e", "line_no")
    # The summary is bounded by the 2^16 buckets, not by the data: broadcast it.
    overlap = (good.join(F.broadcast(summary), "b")
               .select("line_no", "s", "e",
                       F.greatest(F.max("e").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.col("lower_max_end")).alias("before_max_end"),
                       F.coalesce(F.lead("s").over(in_bucket), F.col("higher_min_start"))
                        .alias("after_min_start"))
               .where((F.col("before_max_end") >= F.col("s")) | (F.col("after_min_start") <= F.col("e")))
               .select("line_no", F.lit("overlap").alias("reason")))
    return early.unionByName(inverted).unionByName(overlap)


def require_valid(lines: DataFrame) -> DataFrame:
    """The loaded rules, after failing fast if any line is invalid."""
    bad = validate_rules(lines).limit(5).collect()
    if bad:
        shown = ", ".join(f"line {r.line_no}: {r.reason}" for r in bad)
        raise ValueError(f"range rules are invalid ({shown}); refusing to run the lookup")
    return load_rules(lines)


def compact_rules(rules: DataFrame) -> DataFrame:
    """``start_num, end_num, province, city, rules``: disjoint rules with touching ranges of one place joined.

    ``rules`` is how many were joined.  Two ranges touch when one begins right after the
    other ends.  Every rule that doesn't continue the one before it begins a chain, and a running count of
    these beginnings numbers the chains, so that one may span any number of buckets.
    """
    place = ["province", "city"]
    ordered = with_previous(rules, [], "start_num", ["end_num", *place], DEFAULT_SHIFT)
    continues = F.coalesce(F.col("prev_end_num") + 1 == F.col("start_num"), F.lit(False))
    for c in place:
        continues &= F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    begins = ordered.select("start_num", "end_num", *place, (~continues).cast("long").alias("begins"))
    return (with_running(begins, [], "start_num", sums={"chain": "begins"}, bucket_bits=DEFAULT_SHIFT)
            .groupBy("chain").agg(F.min("start_num").alias("start_num"), F.max("end_num").alias("end_num"),
                                  *(F.min(c).alias(c) for c in place), F.count(F.lit(1)).alias("rules"))
            .drop("chain"))


def area_label(province: Column, city: Column, matched: Column) -> Column:
    """Province immediately followed by city, or the unknown-area label."""
    return F.when(matched, F.concat(province, city)).otherwise(F.lit(UNKNOWN_AREA))


class RangeIndex:
    """Disjoint rules prepared for point lookups.

    The bucketed rule table is counted once: up to ``broadcast_rows`` rows it
    is broadcast and every lookup is a map-side hash join; beyond that,
    lookups shuffle on the bucket, which has at most 2^(32-shift) keys and
    lets adaptive execution split a hot bucket.
    """

    def __init__(self, rules: DataFrame, shift: int = DEFAULT_SHIFT,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.shift = shift
        self.buckets = rules.select(
            F.explode(F.sequence(F.shiftright("start_num", shift), F.shiftright("end_num", shift)))
             .alias("_bucket"),
            F.col("start_num").alias("_start"), F.col("end_num").alias("_end"),
            F.col("province").alias("_province"), F.col("city").alias("_city"))
        # Bucketed rows = sum of bucket spans, computed without exploding anything.
        # Disjoint rules span at most one bucket more than there are buckets in total.
        span = F.shiftright("end_num", shift) - F.shiftright("start_num", shift) + 1
        stats = rules.agg(F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum(F.greatest(span, F.lit(0))), F.lit(0)).alias("rows")).first()
        if stats.rows > stats.n + (1 << (32 - shift)):
            raise ValueError("range rules overlap: their buckets exceed what disjoint rules can span")
        self.rows = int(stats.rows)
        self.broadcast = self.rows <= broadcast_rows

    def lookup(self, points: DataFrame, point_col: str = "ip_num") -> DataFrame:
        """``points`` plus ``province, city, matched`` (left join: every row kept)."""
        right = F.broadcast(self.buckets) if self.broadcast else self.buckets
        p = F.col(point_col)
        cond = ((F.shiftright(p, self.shift) == F.col("_bucket"))
                & (p >= F.col("_start")) & (p <= F.col("_end")))
        return (points.join(right, cond, "left")
                .withColumn("matched", F.col("_start").isNotNull())
                .withColumnRenamed("_province", "province")
                .withColumnRenamed("_city", "city")
                .drop("_bucket", "_start", "_end"))

    def label_counts(self, points: DataFrame, point_col: str = "ip_num") -> DataFrame:
        """``point_col, hits, province, city, matched``: hits per distinct point.

        With a broadcast rule side the lookup runs map-side before the count.
        Otherwise points are first counted per address (map-side combine, so a
        hot client costs one row per task) and only distinct addresses take
        part in the shuffled join.
        """
        if self.broadcast:
            return (self.lookup(points.select(point_col), point_col)
                    .groupBy(point_col, "province", "city", "matched")
                    .agg(F.count(F.lit(1)).alias("hits")))
        per_point = points.groupBy(point_col).agg(F.count(F.lit(1)).alias("hits"))
        return self.lookup(per_point, point_col)
