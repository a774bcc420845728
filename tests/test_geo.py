"""Range rules, the bucketed range join and the area jobs."""

from __future__ import annotations

import collections
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from rillet.operators.ranges import RangeIndex, compact_rules, load_rules, require_valid, validate_rules
from rillet.plans import geo
from tests.brute import UNKNOWN, Rules, parse_line
from tests.conftest import table_folder

SAMPLE_RULES = [
    "x|x|16777216|16777471|x|x|North|Avon",
    "x|x|16777728|16908287|x|x|North||x",
    "x|x|1033625059|1033625059|x|x|东省|江市",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def test_lookup_on_sample_rules(spark):
    cases = {16777216: "NorthAvon", 16777471: "NorthAvon", 16777472: UNKNOWN, 16842752: "North",
             1033625059: "东省江市", 0: UNKNOWN, 4294967295: UNKNOWN}
    for order in (SAMPLE_RULES, list(reversed(SAMPLE_RULES))):
        index = RangeIndex(require_valid(lines_df(spark, order)))
        pts = spark.createDataFrame([(k,) for k in cases], "ip_num long")
        got = index.lookup(pts).select(
            "ip_num", F.when(F.col("matched"), F.concat("province", "city")).otherwise(F.lit(UNKNOWN)))
        assert {r[0]: r[1] for r in got.collect()} == cases


def test_lookup_without_rules_is_all_unknown(spark):
    empty = spark.createDataFrame([], "line_no long, line string")
    index = RangeIndex(load_rules(empty))
    pts = spark.createDataFrame([(1,), (2,)], "ip_num long")
    assert [r.matched for r in index.lookup(pts).collect()] == [False, False]


def test_shuffle_join_path_matches_broadcast_path(spark):
    rnd = random.Random(7)
    bounds = sorted(rnd.sample(range(0, 2**32), 400))
    lines = [f"a|b|{bounds[i]}|{bounds[i + 1] - 1}|c|d|P{i}|C{i % 7}" for i in range(0, 398, 2)]
    rules = require_valid(lines_df(spark, lines))
    pts = spark.createDataFrame([(rnd.randrange(0, 2**32),) for _ in range(3000)], "ip_num long")
    small = RangeIndex(rules, broadcast_rows=0)
    big = RangeIndex(rules)
    assert not small.broadcast and big.broadcast
    a = sorted(tuple(r) for r in small.lookup(pts).collect())
    b = sorted(tuple(r) for r in big.lookup(pts).collect())
    assert a == b
    brute = Rules(lines)
    for ip, province, city, matched in a:
        r = brute.find(ip)
        assert matched == (r is not None) and (not matched or (province, city) == (r[2], r[3]))
    counted = sorted(tuple(r) for r in small.label_counts(pts).select("ip_num", "hits", "matched").collect())
    assert sum(c[1] for c in counted) == 3000


def test_validation_reasons(spark):
    # Rule lines made up for the test, most of them invalid on purpose.
    lines = [
        "x|x|10|20|x|x|A|a",        # 1 overlaps 2
        "x|x|20|30|x|x|B|b",        # 2
        "x|x|40|35|x|x|C|c",        # 3 inverted
        "x|x|1|2|x|x|D",            # 4 short
        "x|x|abc|5|x|x|E|e",        # 5 bad bound
        "x|x|5|4294967296|x|x|F|f",  # 6 bad bound (above 2^32-1)
        "x|x|100|100000000|x|x|G|g",  # 7 overlaps 8 across buckets
        "x|x|99999999|99999999|x|x|H|h",  # 8
        "x|x|200000000|200000001|x|x|I|i",  # 9 fine
        "x|x|-1|3|x|x|J|j",          # 10 bad bound
        "x|x|10|20|x|x|K|k",         # 11 same range as 1
    ]
    got = sorted(tuple(r) for r in validate_rules(lines_df(spark, lines)).collect())
    assert got == [(1, "overlap"), (2, "overlap"), (3, "inverted"), (4, "short"), (5, "bad_bound"),
                   (6, "bad_bound"), (7, "overlap"), (8, "overlap"), (10, "bad_bound"), (11, "overlap")]
    with pytest.raises(ValueError):
        require_valid(lines_df(spark, lines))


def test_load_rules_fails_on_short_lines(spark):
    with pytest.raises(Exception):
        load_rules(lines_df(spark, ["x|x|1|2|x|x|P"])).collect()


def test_range_join_plan_has_no_nested_loop(spark):
    folder = table_folder("sf0.01")
    plan = geo.area_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEval" not in plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def brute_geo(request):
    folder = table_folder(request.param)
    con = duckdb.connect()
    rules = Rules([r[0] for r in con.execute(f"select line from '{folder}/ip_rule_lines.parquet'").fetchall()])
    log = con.execute(f"select log_file, line_no, line from '{folder}/access_log.parquet'").fetchall()
    parsed = [(f, n, *parse_line(line)) for f, n, line in log]
    return folder, rules, parsed


def test_parse_access_log_matches_brute_force(spark, brute_geo):
    folder, _, parsed = brute_geo
    got = collections.Counter((r.log_file, r.line_no, r.reason, r.clientip, r.ip_num)
                              for r in geo.parse_access_log(spark, folder).collect())
    assert got == collections.Counter(parsed)


def test_area_counts_match_brute_force(spark, brute_geo):
    folder, rules, parsed = brute_geo
    expected = collections.Counter(rules.area(ip) for _, _, reason, _, ip in parsed if reason is None)
    got = {r.area: r.num for r in geo.area_counts(spark, folder).collect()}
    assert got == dict(expected)
    rejects = collections.Counter(reason for _, _, reason, _, _ in parsed if reason)
    assert {r.reason: r.lines for r in geo.access_log_rejects(spark, folder).collect()} == dict(rejects)
    assert sum(got.values()) + sum(rejects.values()) == len(parsed)
    known = sorted(((a, n) for a, n in expected.items() if a != UNKNOWN), key=lambda kv: (-kv[1], kv[0]))[:10]
    top = [(r.rank, r.area, r.num) for r in geo.top_known_areas(spark, folder).orderBy("rank").collect()]
    assert top == [(i + 1, a, n) for i, (a, n) in enumerate(known)]


def test_client_reports_match_brute_force(spark, brute_geo):
    folder, rules, parsed = brute_geo
    hits = collections.Counter(ip for _, _, reason, _, ip in parsed if reason is None)
    unmatched = {ip: n for ip, n in hits.items() if rules.find(ip) is None}
    got = {r.ip_num: r.hits for r in geo.unmatched_client_hits(spark, folder).collect()}
    assert got == unmatched
    best = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    top = geo.client_hits_top(spark, folder).orderBy("rank").collect()
    assert [(r.ip_num, r.hits, r.area) for r in top] == [(ip, n, rules.area(ip)) for ip, n in best]
    per_area = collections.defaultdict(set)
    for ip in hits:
        per_area[rules.area(ip)].add(ip)
    for r in geo.approx_distinct_clients_per_area(spark, folder).collect():
        exact = len(per_area[r.area])
        if exact <= 1000:
            assert r.clients == exact
        else:
            assert abs(r.clients - exact) <= 0.05 * exact
    distinct = {r.ip_num: r.matched for r in geo.geolocate_distinct_addresses(spark, folder).collect()}
    assert distinct == {ip: rules.find(ip) is not None for ip in hits}


def test_area_job_replaces_and_append_doubles(spark):
    folder = table_folder("sf0.01")
    counts = {r.area: r.num for r in geo.area_counts(spark, folder).collect()}
    job = geo.area_hits_job(spark, folder).collect()
    assert {r.area: r.num for r in job} == counts and len(job) == len(counts)
    appended = geo.area_sum_append(spark, folder).collect()
    twice = collections.Counter((r.area, r.num) for r in appended)
    assert twice == collections.Counter({kv: 2 for kv in counts.items()})
    assert len({r.id for r in appended}) == len(appended)


def test_area_counts_same_without_broadcast(spark):
    folder = table_folder("sf0.01")
    broadcast = {r.area: r.num for r in geo.area_counts(spark, folder).collect()}
    spark.conf.set(geo.BROADCAST_ROWS_CONF, "0")
    try:
        shuffled_df = geo.area_counts(spark, folder)
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
        shuffled = {r.area: r.num for r in shuffled_df.collect()}
        clients = {r.area: r.clients for r in geo.approx_distinct_clients_per_area(spark, folder).collect()}
    finally:
        spark.conf.unset(geo.BROADCAST_ROWS_CONF)
    assert "NestedLoop" not in plan
    assert shuffled == broadcast
    assert set(clients) == set(broadcast)


def test_server_reports_match_brute_force(spark, brute_geo):
    folder, rules, parsed = brute_geo
    hits = collections.Counter((f.split("/")[0], rules.area(ip)) for f, _, reason, _, ip in parsed if reason is None)
    got = {(r.server, r.area): r.hits for r in geo.area_hits_by_server(spark, folder).collect()}
    assert got == dict(hits)
    rejects = collections.Counter((f.split("/")[0], reason) for f, _, reason, _, _ in parsed if reason)
    assert {(r.server, r.reason): r.lines for r in geo.rejects_by_server(spark, folder).collect()} == dict(rejects)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_overlap_validation_matches_pairwise_check(spark, seed):
    rnd = random.Random(seed)
    ranges = []
    for _ in range(120):
        kind = rnd.random()
        start = rnd.randrange(0, 2**32 - 1)
        if kind < 0.1:
            length = rnd.randrange(2**24, 2**31)          # spans many /16 buckets
        elif kind < 0.5:
            length = rnd.randrange(0, 2**16)              # within one or two buckets
        else:
            length = rnd.randrange(0, 2**20)
        ranges.append((start, min(start + length, 2**32 - 1)))
    ranges += [ranges[3], (ranges[7][1], ranges[7][1] + 5)]  # an exact copy and a touching range
    lines = [f"a|b|{s}|{e}|c|d|P|C" for s, e in ranges]
    expected = set()
    for i, (s1, e1) in enumerate(ranges):
        for j, (s2, e2) in enumerate(ranges):
            if i != j and s1 <= e2 and s2 <= e1:
                expected.add(i + 1)
    got = {r.line_no for r in validate_rules(lines_df(spark, lines)).collect() if r.reason == "overlap"}
    assert got == expected


def joined_ranges(rules):
    """Made by walking the sorted rules one by one."""
    out = []
    for start, end, *place in sorted(rules):
        if out and out[-1][1] + 1 == start and out[-1][2] == place:
            out[-1] = [out[-1][0], end, place, out[-1][3] + 1]
        else:
            out.append([start, end, place, 1])
    return {(a, b, *place, n) for a, b, place, n in out}


def test_compact_rules_join_chains_of_any_length(spark):
    rnd = random.Random(6)
    # Made-up rules: long runs of touching ranges over many buckets, with gaps and changes of place.
    rules, at = [], 5
    while at < 2**31:
        place = rnd.choice([("Tal", "mora"), ("Talm", "ora"), ("Tal", "")])
        for _ in range(rnd.choice([1, 2, 40])):
            end = at + rnd.choice([0, 100, 70_000, 3_000_000])
            rules.append((at, end, *place))
            at = end + 1
        at += rnd.choice([0, 0, 1, 10**6])
    rnd.shuffle(rules)
    table = spark.createDataFrame(rules, "start_num long, end_num long, province string, city string")
    assert {tuple(r) for r in compact_rules(table).collect()} == joined_ranges(rules)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compact_rule_table(spark, scale):
    folder = table_folder(scale)
    rules = [tuple(r)[1:] for r in geo.load_ip_rules(spark, folder).collect()]
    assert {tuple(r) for r in geo.compact_ip_rules(spark, folder).collect()} == joined_ranges(rules)


def test_area_visits_match_brute_force(spark, brute_geo):
    import datetime as dt
    import re

    from tests.brute import json_object
    folder, rules, parsed = brute_geo
    lines = duckdb.connect().execute(f"select line from '{folder}/access_log.parquet'").fetchall()
    hits = collections.defaultdict(list)
    for (line,), (_, _, reason, _, ip) in zip(lines, parsed):
        value = json_object(line).get("time") if reason is None else None
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d", value):
            hits[ip].append(dt.datetime.fromisoformat(value))
    visits, clients = collections.Counter(), collections.Counter()
    for ip, times in hits.items():
        times.sort()
        visits[rules.area(ip)] += 1 + sum(b - a > dt.timedelta(minutes=30) for a, b in zip(times, times[1:]))
        clients[rules.area(ip)] += 1
    got = geo.area_visits(spark, folder).collect()
    assert {r.area: (r.visits, r.clients) for r in got} == {a: (visits[a], clients[a]) for a in clients}


def _search_term(path):
    """The decoded search term of a request path, or None."""
    import re
    from urllib.parse import unquote_to_bytes
    if not isinstance(path, str) or not path.startswith("/search?"):
        return None
    terms = [p[2:] for p in path[8:].split("#")[0].split("&") if p.startswith("q=")]
    if not terms or re.search("%(?![0-9A-Fa-f]{2})", terms[0]):
        return None
    try:
        return unquote_to_bytes(terms[0].replace("+", " ")).decode() or None
    except UnicodeDecodeError:
        return None


def test_area_search_terms_match_brute_force(spark, brute_geo):
    from tests.brute import json_object
    folder, rules, parsed = brute_geo
    lines = duckdb.connect().execute(f"select log_file, line_no, line from '{folder}/access_log.parquet'").fetchall()
    found = collections.defaultdict(dict)
    for (file, number, line), (_, _, reason, _, ip) in zip(lines, parsed):
        term = _search_term(json_object(line).get("path")) if reason is None else None
        if term:
            found[rules.area(ip), term][file, number] = ip
    areas = collections.defaultdict(list)
    for (area, term), hits in found.items():
        areas[area].append((-len(set(hits.values())), term.encode(), len(hits)))
    want = {(area, rank, term.decode(), -clients, searches) for area, terms in areas.items()
            for rank, (clients, term, searches) in enumerate(sorted(terms)[:10], 1)}
    got = geo.area_search_terms(spark, folder).collect()
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want


def test_search_terms_are_decoded_or_left_out(spark):
    import random

    from pyspark.sql import functions as F

    from rillet.functions.urls import query_value
    # Made-up request paths, many of them deliberately corrupted.
    values = ["a+b", "%C3%A9t%c3%a9", "%E4%B8%AD中", "%F0%9F%98%80", "", "+", "%", "%4", "%%41", "%+5", "%-1", "%C3", "%C0%80",
              "%ED%A0%80", "%F4%90%80%80", "%E0%80%80", "%EF%BF%BD", "%25", "%2541", "a=b", "x" * 50_000 + "%20" * 20_000]
    rnd = random.Random(4)
    values += ["".join(rnd.choice(["%C3", "%A9", "%E2", "%82", "%AC", "%F0", "%9F", "%41", "%", "a", "+"])
                       for _ in range(rnd.randrange(1, 6))) for _ in range(2000)]
    paths = [f"/search?q={v}" for v in values] + ["/search?p=1&q=a&q=b#q=c", "/search?#q=a", "/search?q", "/search?xq=1", "/search?q=&q=b"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select("path", query_value(F.substring("path", 9, 10**6), "q")).collect()
    assert {p: term or None for p, term in got} == {p: _search_term(p) for p in paths}


def test_visits_end_after_thirty_minutes(spark):
    run = geo.new_run_dir(spark, "test-visits")
    lines_df(spark, SAMPLE_RULES).write.parquet(f"{run}/ip_rule_lines.parquet")
    # Made-up hits of one client: exactly 30 minutes apart, then a second more, then odd times.
    times = ["2026-03-01T10:10:00+00:00", "2026-03-01T11:40:00+01:00", "2026-03-01T11:10:01+00:00", "2026-02-30T10:00:00+00:00",
             "2026-03-01 23:00:00+00:00", "2026-03-01T23:00:00Z", ""]
    log = [("f", n, '{"clientip":"1.0.0.1","time":"%s"}' % t) for n, t in enumerate(times)] * 2
    log += [("f", 99, '{"clientip":"9.9.9.9","time":"2026-03-01T23:00:00Z","time":"2026-03-01T23:00:00-05:00"}')]
    spark.createDataFrame(log, "log_file string, line_no long, line string").write.parquet(f"{run}/access_log.parquet")
    assert {tuple(r) for r in geo.area_visits(spark, run).collect()} == {("NorthAvon", 2, 1), (UNKNOWN, 1, 1)}


def test_every_job_validates_the_rules(spark):
    run = geo.new_run_dir(spark, "test-index")
    lines_df(spark, SAMPLE_RULES).write.parquet(f"{run}/ip_rule_lines.parquet")
    geo._index(spark, run)
    clash = spark.createDataFrame([(4, "x|x|1|2|x|x|A|b"), (5, "x|x|1|5|x|x|A|b")], "line_no long, line string")
    clash.write.mode("append").parquet(f"{run}/ip_rule_lines.parquet")
    with pytest.raises(ValueError):
        geo._index(spark, run)


def test_short_rule_line_fails_whichever_columns_are_read(spark):
    from rillet.operators.ranges import load_rules
    rules = load_rules(spark.createDataFrame([(1, "x|x|1|2|x")], "line_no long, line string"))
    for part in (rules, rules.select("province")):
        with pytest.raises(Exception, match="bad rule line"):
            part.count()


def test_a_line_is_one_whole_json_object(spark):
    from pyspark.sql import functions as F

    from rillet.functions.jsonlog import parse_clientip, with_clientip
    # Made-up log lines: joined objects and trailing text, then valid ones with unusual separators.
    bad = ['{"clientip":"1.2.3.4"}{"clientip":"5.6.7.8"}', '{"clientip":"1.2.3.4"} junk}', '{"a":1},{"b":2}',
           '{"a":1}] [{"b":2}', "", "  ", "[]", "7", '{"clientip":"1.2', "null"]
    good = ['{"clientip":"1.2.3.4","ua":"a\u2028b\u0085c"}', ' {"clientip":"1.2.3.4"}\r', "{}", '{clientip:"1.2.3.4"}']
    lines = spark.createDataFrame([(t, t in good) for t in bad + good], "line string, ok boolean")
    assert with_clientip(lines).where(F.col("is_object") != F.col("ok")).collect() == []
    assert lines.where(parse_clientip("line")["is_object"] != F.col("ok")).collect() == []


def test_area_hits_by_hour_match_brute_force(spark, brute_geo):
    import datetime as dt

    from tests.brute import json_object
    folder, rules, parsed = brute_geo
    lines = duckdb.connect().execute(f"select log_file, line_no, line from '{folder}/access_log.parquet'").fetchall()
    expected = collections.Counter()
    for (_, _, line), (_, _, reason, _, ip) in zip(lines, parsed):
        if reason is not None:
            continue
        value = json_object(line).get("time")
        hour = None
        if isinstance(value, str):
            try:
                ts = dt.datetime.fromisoformat(value).astimezone(dt.timezone.utc).replace(tzinfo=None)
                hour = ts.replace(minute=0, second=0, microsecond=0)
            except ValueError:
                hour = None
        expected[(rules.area(ip), hour)] += 1
    got = {(r.area, r.hour): r.hits for r in geo.area_hits_by_hour(spark, folder).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_log_lines_match_brute_force(spark, scale):
    import datetime as dt
    import re as _re

    from tests.brute import json_object
    folder = table_folder(scale)
    rows = duckdb.connect().execute(f"select log_file, line from '{folder}/access_log.parquet'").fetchall()
    expected: dict = {}
    for log_file, line in rows:
        obj = json_object(line)
        m = _re.search(r"access-([0-9]{10})\.log$", log_file)
        if obj is None or m is None or not isinstance(obj.get("time"), str):
            continue
        try:
            served = dt.datetime.fromisoformat(obj["time"]).astimezone(dt.timezone.utc)
        except ValueError:
            continue
        written = dt.datetime.strptime(m.group(1), "%Y%m%d%H").replace(tzinfo=dt.timezone.utc)
        lag = int(written.timestamp()) - int(served.timestamp())
        if lag >= 3600:
            server = log_file.split("/")[0]
            n, worst = expected.get(server, (0, lag))
            expected[server] = (n + 1, max(worst, lag))
    got = {r.server: (r.late_lines, r.max_lag_seconds) for r in geo.late_log_lines(spark, folder).collect()}
    assert got == expected and got


def test_range_index_refuses_wide_overlapping_rules(spark):
    # Made-up rules: many copies of one range that covers most of the address space.
    rules = spark.createDataFrame([(0, 2**32 - 1, "P", "C")] * 3, "start_num long, end_num long, province string, city string")
    with pytest.raises(ValueError):
        RangeIndex(rules)


def test_area_job_can_fail_on_bad_lines(spark):
    run = geo.new_run_dir(spark, "test-strict")
    db = geo._fresh_database(spark, run)
    with pytest.raises(ValueError, match="rejected log line"):
        geo.run_area_job(spark, table_folder("odd"), f"{db}.area_sum", on_error="fail")
    assert not spark.catalog.tableExists(f"{db}.area_sum")


def test_status_by_area_matches_brute_force(spark, brute_geo):
    import json as _json
    import re as _re

    from tests.brute import json_object
    folder, rules, parsed = brute_geo
    lines = duckdb.connect().execute(f"select log_file, line_no, line from '{folder}/access_log.parquet'").fetchall()
    expected = collections.Counter()
    for (_, _, line), (_, _, reason, _, ip) in zip(lines, parsed):
        if reason is not None:
            continue
        value = json_object(line).get("status")
        text = None if value is None else (value if isinstance(value, str) else _json.dumps(value))
        cls = text[0] + "xx" if text is not None and _re.fullmatch(r"[1-5][0-9][0-9]", text) else "other"
        expected[(rules.area(ip), cls)] += 1
    got = {(r.area, r.status_class): r.hits for r in geo.status_by_area(spark, folder).collect()}
    assert got == dict(expected)


def test_geolocate_hits_rows_match_brute_force(spark, brute_geo):
    folder, rules, parsed = brute_geo
    expected = collections.Counter()
    for f, n, reason, text, ip in parsed:
        if reason is None:
            r = rules.find(ip)
            expected[(f, n, text, ip, r[2] if r else None, r[3] if r else None, rules.area(ip), r is not None)] += 1
    got = collections.Counter(tuple(r) for r in geo.geolocate_hits(spark, folder).collect())
    assert got == expected
    texts = collections.Counter()
    for _, _, reason, text, _ in parsed:
        if text is not None:
            texts[text] += 1
    numbers = {r.clientip: (r.ip_num, r.valid) for r in geo.ip_to_number(spark, folder).collect()}
    from tests.brute import ip_number
    assert numbers == {t: (ip_number(t), ip_number(t) is not None) for t in texts}
