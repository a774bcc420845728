"""Previous-row lookup within groups, split into order buckets.

Every table built in this file is made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.ordered import with_previous


def test_with_previous_matches_a_plain_window(spark):
    rnd = random.Random(3)
    seqs = rnd.sample(range(0, 5000), 1500)
    rows = [("hot" if i % 3 else f"k{i % 11}", s, rnd.randrange(100)) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "g string, s long, v long")
    got = {(r.g, r.s): r.prev_v for r in with_previous(df, ["g"], "s", ["v"], bucket_bits=4).collect()}
    w = Window.partitionBy("g").orderBy("s")
    want = {(r.g, r.s): r.p for r in df.select("g", "s", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_with_running_matches_plain_windows(spark):
    from rillet.operators.ordered import with_running
    rnd = random.Random(5)
    seqs = rnd.sample(range(0, 4000), 1200)
    rows = [("hot" if i % 4 else f"k{i % 7}", s, rnd.randrange(5), None if rnd.random() < 0.7 else rnd.randrange(50))
            for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "g string, s long, v long, m long")
    got = {(r.g, r.s): (r.total, r.lastm)
           for r in with_running(df, ["g"], "s", sums={"total": "v"}, lasts={"lastm": "m"}, bucket_bits=5).collect()}
    w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.g, r.s): (r.t, r.l) for r in df.select(
        "g", "s", F.sum("v").over(w).alias("t"), F.last("m", ignorenulls=True).over(w).alias("l")).collect()}
    assert got == want


def test_running_max_over_the_whole_table(spark):
    from rillet.operators.ordered import with_running
    rnd = random.Random(8)
    rows = [(s, rnd.randrange(1000)) for s in rnd.sample(range(0, 3000), 900)]
    df = spark.createDataFrame(rows, "s long, v long")
    got = {r.s: r.top for r in with_running(df, [], "s", maxes={"top": "v"}, bucket_bits=6).collect()}
    best, want = -1, {}
    for s, v in sorted(rows):
        best = max(best, v)
        want[s] = best
    assert got == want
