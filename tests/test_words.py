"""Word jobs: sketches within their stated bounds, and the text-folder job."""

from __future__ import annotations

import collections

import duckdb
import pytest

from rillet.plans import words
from rillet.session import new_run_dir
from tests.brute import tokens
from tests.conftest import table_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exact_counts(request):
    folder = table_folder(request.param)
    lines = duckdb.connect().execute(f"select line from '{folder}/word_files.parquet'").fetchall()
    return folder, collections.Counter(t for (line,) in lines for t in tokens(line))


def test_approx_distinct_words_within_two_percent(spark, exact_counts):
    folder, counts = exact_counts
    row = words.approx_distinct_words(spark, folder).collect()[0]
    assert row.tokens == sum(counts.values())
    assert abs(row.words - len(counts)) <= 0.02 * len(counts)
    if len(counts) < 65_536:
        assert row.words == len(counts)  # exact below the sketch's nominal size, "" included


def test_heavy_hitters_bounds(spark, exact_counts):
    folder, counts = exact_counts
    n = sum(counts.values())
    got = {r.word: r.est for r in words.heavy_hitter_words(spark, folder).collect()}
    must = {w for w, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for w, est in got.items():
        assert counts[w] >= 0.009 * n
        assert counts[w] - 0.001 * n <= est <= counts[w] + 0.001 * n


def test_word_count_folder_writes_new_folder(spark):
    run = new_run_dir(spark, "test-word-folder")
    lines = ["a b a", " a  b ", "", "   ", "x,1 y)", "A a,\tb"]
    spark.createDataFrame([(s,) for s in lines], "value string").coalesce(1).write.text(f"{run}/in")
    got = {r.word: (r["count"], r.line) for r in words.word_count_folder(spark, f"{run}/in", f"{run}/out").collect()}
    expected = collections.Counter(t for s in lines for t in tokens(s))
    assert {w: c for w, (c, _) in got.items()} == dict(expected)
    assert got["x,1"] == (1, "(x,1,1)")
    with pytest.raises(Exception):
        words.word_count_folder(spark, f"{run}/in", f"{run}/out")


def test_window_of_running_totals_on_ticks(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    rows = [(t0, "a b a"), (t0 + dt.timedelta(seconds=2), "b c"), (t0 + dt.timedelta(seconds=5), "a")]
    df = spark.createDataFrame(rows, "arrived_at timestamp, line string")
    got = {r.word: r.total for r in words.window_of_running_totals(df, "arrived_at", "line", 2).collect()}
    assert got == {"a": 5, "b": 4, "c": 2}
    end = words.window_of_running_totals(df, "arrived_at", "line", 2).first().window_end
    assert end == t0 + dt.timedelta(seconds=6)



@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_redeliveries_and_duplicates_match_brute_force(spark, scale):
    import datetime as dt
    folder = table_folder(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    files: dict = {}
    for name, arrived, line_no, line in con.execute(
            f"select file_name, arrived_at, line_no, line from '{folder}/word_files.parquet'").fetchall():
        f = files.setdefault(name, {"arrived": arrived, "lines": []})
        f["arrived"] = min(f["arrived"], arrived)
        f["lines"].append((line_no, line))
    by_content: dict = {}
    for name, f in files.items():
        by_content.setdefault(tuple(sorted(f["lines"])), []).append((f["arrived"], name))
    expected = {}
    for group in by_content.values():
        group.sort()
        first_at, first = group[0]
        for at, name in group[1:]:
            expected[name] = (first, int((at - first_at).total_seconds()))
    got = {r.file_name: (r.original, r.delay_seconds) for r in words.word_file_redeliveries(spark, folder).collect()}
    assert got == expected
    assert got or scale != "sf0.1"  # the larger table holds redelivered files
    events = collections.Counter(con.execute(
        f"select agent_host, received_at, event_time, body from '{folder}/agent_events.parquet'").fetchall())
    want = collections.defaultdict(lambda: [0, 0])
    for (host, received, _, _), n in events.items():
        if n > 1:
            hour = received.astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
            want[(host, hour)][0] += 1
            want[(host, hour)][1] += n - 1
    got = {(r.agent_host, r.hour): [r.events, r.extra_copies] for r in words.agent_event_duplicates(spark, folder).collect()}
    assert got == dict(want) and got


def test_word_count_folder_keeps_carriage_returns(spark):
    run = new_run_dir(spark, "test-crlf")
    spark.createDataFrame([("a b\r",), ("b\r",)], "value string").write.text(f"{run}/in")
    got = {r.word: r["count"] for r in words.word_count_folder(spark, f"{run}/in", f"{run}/out").collect()}
    assert got == {"a": 1, "b\r": 2}
