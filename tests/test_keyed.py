"""Keyed-table operators: hand-made cases and a literal replay of the command log.

Every table built in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import heapq

import duckdb
import pytest

from rillet.operators import keyed, lifetimes
from rillet.plans import keyed as keyed_jobs
from tests.compare import norm
from tests.conftest import table_folder

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
ENTRY = "kv_key string, field string, value string, seq long, expires_at timestamp"
CMD = "seq long, command string, kv_key string, field string, value string, ttl_seconds long, issued_at timestamp"


def table(spark, *rows):
    return spark.createDataFrame([(k, f, v, s, e) for k, f, v, s, e in rows], ENTRY)


def commands(spark, *rows):
    return spark.createDataFrame(list(rows), CMD)


def base(spark):
    return table(spark, ("a", None, "1", 1, None), ("b", None, "2", 2, None))


def as_dict(df):
    return {(r.kv_key, r.field): r.value for r in df.collect()}


def cmd(seq, name, key, field=None, value=None, ttl=None, at=None):
    return (seq, name, key, field, value, ttl, at or T0 + dt.timedelta(seconds=seq))


def test_small_cases(spark):
    up = keyed.upsert(base(spark), commands(spark, cmd(10, "SET", "a", value="3"), cmd(11, "set", "a", value="4"),
                                            cmd(12, "SET", "c", value="5")))
    assert as_dict(up) == {("a", None): "4", ("b", None): "2", ("c", None): "5"}
    nx = keyed.insert_absent(base(spark), commands(spark, cmd(10, "SETNX", "a", value="3"),
                                                   cmd(11, "SETNX", "c", value="5"), cmd(12, "setnx", "c", value="6")))
    assert as_dict(nx) == {("a", None): "1", ("b", None): "2", ("c", None): "5"}
    probes = commands(spark, cmd(10, "GET", "a"), cmd(11, "GET", "z"))
    assert {r.kv_key: r.value for r in keyed.lookup(base(spark), probes).collect()} == {"a": "1", "z": None}
    ex = commands(spark, cmd(10, "EXISTS", "a"), cmd(11, "EXISTS", "z"))
    assert [r.kv_key for r in keyed.exists(base(spark), ex).collect()] == ["a"]
    de = commands(spark, cmd(10, "DEL", "a"), cmd(11, "DEL", "z"))
    assert as_dict(keyed.delete(base(spark), de)) == {("b", None): "2"}
    ap = commands(spark, cmd(11, "APPEND", "a", value="y"), cmd(10, "APPEND", "a", value="x"),
                  cmd(12, "APPEND", "c", value="z"))
    assert as_dict(keyed.append(base(spark), ap)) == {("a", None): "1xy", ("b", None): "2", ("c", None): "z"}
    hs = commands(spark, cmd(10, "HSET", "h", "f", "1"), cmd(11, "HSET", "h", "g", "2"), cmd(12, "HSET", "h", "f", "3"))
    maps = keyed.field_maps(keyed.upsert(base(spark), hs)).collect()
    assert [(r.kv_key, dict(r.fields)) for r in maps] == [("h", {"f": "3", "g": "2"})]


def test_expiry_lifetime(spark):
    cmds = commands(spark, cmd(10, "SETEX", "a", value="9", ttl=10, at=T0))
    alive = keyed.expire_as_of(base(spark), cmds, "2026-03-01 00:00:09")
    gone = keyed.expire_as_of(base(spark), cmds, "2026-03-01 00:00:10")
    assert as_dict(alive)[("a", None)] == "9"
    assert ("a", None) not in as_dict(gone)


def test_expiry_that_lies_behind_an_earlier_command(spark):
    # Made-up log: the second command was issued 50 s before the first.
    times = [T0 + dt.timedelta(seconds=n) for n in (100, 50, 52)]
    cmds = commands(spark, cmd(10, "SET", "a", value="1", at=times[0]), cmd(11, "SETEX", "k", value="v", ttl=5, at=times[1]),
                    cmd(12, "APPEND", "k", value="+", at=times[2]))
    got = {r.kv_key: (r.value, norm(r.expires_at)) for r in keyed.replay(table(spark), cmds).collect()}
    assert got == {"a": ("1", None), "k": ("v+", norm(T0 + dt.timedelta(seconds=55)))}


def test_setex_and_null_lifetimes(spark):
    entries = table(spark, ("h", "f", "x", 1, None), ("k", None, "v", 2, T0 + dt.timedelta(seconds=60)))
    cmds = commands(spark, cmd(10, "SETEX", "h", value="p", ttl=500, at=T0), cmd(11, "EXPIRE", "k", at=T0))
    got = keyed.expire_as_of(entries, cmds, "2026-03-01 00:02:00").collect()
    assert {(r.kv_key, r.field, r.value, norm(r.expires_at)) for r in got} == {
        ("h", None, "p", norm(T0 + dt.timedelta(seconds=500))), ("k", None, "v", None)}


def test_first_entry_reaching_a_value(spark):
    import random
    rnd = random.Random(4)
    log = sorted((seq, rnd.choice([rnd.randrange(100), rnd.randrange(10**6)])) for seq in rnd.sample(range(200_000), 1500))
    asked = [(seq, rnd.randrange(10**6 + 2000)) for seq, _ in log]
    got = lifetimes.first_reaching(spark.createDataFrame(log, "seq long, us long"), spark.createDataFrame(asked, "seq long, us long"))
    want = {(s, u): next((at for at, v in log if at > s and v >= u), None) for s, u in asked}
    assert {(r.seq, r.us): r.due for r in got.collect()} == want


def _literal_replay(entries, cmds, final_time):
    """Apply commands one by one to a dict store, removing expired keys first."""
    store, expiry, heap = {}, {}, []
    for k, f, v, s, e in entries:
        store.setdefault(k, {})[f] = (v, s)
        if e is not None:
            expiry[k] = e
            heapq.heappush(heap, (e, k))

    def purge(now):
        while heap and heap[0][0] <= now:
            e, k = heapq.heappop(heap)
            if expiry.get(k) == e:
                store.pop(k, None)
                expiry.pop(k, None)

    def set_expiry(k, at, ttl):
        expiry.pop(k, None)
        if ttl is not None:
            expiry[k] = at + dt.timedelta(seconds=ttl)
            heapq.heappush(heap, (expiry[k], k))

    for seq, name, k, f, v, ttl, at in cmds:
        purge(at)
        name = name.upper()
        rows = store.get(k)
        plain = rows is not None and None in rows
        if name == "SET" or (name == "SETNX" and not rows):
            store[k] = {None: (v, seq)}
            expiry.pop(k, None)
        elif name == "SETEX":
            store[k] = {None: (v, seq)}
            set_expiry(k, at, ttl)
        elif name == "APPEND":
            if not rows:
                store[k] = {None: (v or "", seq)}
                expiry.pop(k, None)
            elif plain:
                rows[None] = ((rows[None][0] or "") + (v or ""), seq)
        elif name == "DEL":
            store.pop(k, None)
            expiry.pop(k, None)
        elif name == "EXPIRE":
            if rows:
                set_expiry(k, at, ttl)
        elif name == "HSET":
            if not rows:
                store[k] = {}
                expiry.pop(k, None)
            if not plain:
                store[k][f] = (v, seq)
    purge(final_time)
    return {(k, f, v, s, expiry.get(k)) for k, rows in store.items() for f, (v, s) in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_and_expire_match_literal_replay(spark, scale):
    folder = table_folder(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    entries = con.execute(f"select kv_key, field, value, seq, expires_at from '{folder}/kv_entries.parquet'").fetchall()
    cmds = con.execute(f"select seq, command, kv_key, field, value, ttl_seconds, issued_at "
                       f"from '{folder}/kv_commands.parquet' order by seq").fetchall()

    def rows(df):
        return {tuple(norm(x) for x in r) for r in df.collect()}

    def normed(s):
        return {tuple(norm(x) for x in r) for r in s}

    expected = _literal_replay(entries, cmds, cmds[-1][6])
    assert rows(keyed_jobs.keyed_command_replay(spark, folder)) == normed(expected)
    e = spark.read.parquet(f"{folder}/kv_entries.parquet")
    c = spark.read.parquet(f"{folder}/kv_commands.parquet")
    assert rows(keyed.replay(e, c)) == normed(expected)

    as_of = dt.datetime(2026, 3, 5, tzinfo=UTC)
    chosen = [c for c in cmds if c[1].upper() in ("SETEX", "EXPIRE") and c[6] <= as_of]
    expected = {r for r in _literal_replay(entries, chosen, as_of)}
    assert rows(keyed_jobs.keyed_expire(spark, folder)) == normed(expected)
    assert rows(keyed.expire_as_of(e, c, "2026-03-05 00:00:00")) == normed(expected)


def _log(cmds):
    """Command rows in issue order, as the literal replay takes them."""
    return [tuple(r) for r in cmds.orderBy("seq").select(
        "seq", "command", "kv_key", "field", "value", "ttl_seconds", "issued_at").collect()]


def test_replay_of_hot_keys_matches_literal_replay(spark):
    # A made-up command log: one hash key and one counter take most commands,
    # with resets, creations by SETNX/APPEND/HSET and kind mismatches mixed in.
    entries = table(spark, ("h", "f0", "x", 1, None), ("c", None, "0", 2, None),
                    ("e", None, "old", 3, T0 + dt.timedelta(seconds=50)), ("p", None, "1", 4, None))
    rows = []
    seq = 10
    for i in range(300):
        rows.append(cmd(seq, "HSET", "h", f"f{i % 7}", f"v{i}")); seq += 1
        rows.append(cmd(seq, "append", "c", value=str(i % 10))); seq += 1
    rows += [cmd(seq, "APPEND", "h", value="no"), cmd(seq + 1, "HSET", "c", "f", "no"),
             cmd(seq + 2, "DEL", "p"), cmd(seq + 3, "SETNX", "p", value="n1"), cmd(seq + 4, "APPEND", "p", value="+"),
             cmd(seq + 5, "SETNX", "p", value="n2"), cmd(seq + 6, "APPEND", "n", value="a"),
             cmd(seq + 7, "HSET", "m", "k", "1"), cmd(seq + 8, "SET", "s", value="S"), cmd(seq + 9, "APPEND", "s", value="!"),
             cmd(seq + 10, "APPEND", "e", value="?"), cmd(seq + 11, "GET", "h")]
    cmds = commands(spark, *rows)

    def rows_of(df):
        return {tuple(norm(x) for x in r) for r in df.collect()}

    fast = rows_of(keyed.replay(entries, cmds))
    expected = _literal_replay([tuple(r) for r in entries.select("kv_key", "field", "value", "seq", "expires_at").collect()],
                               _log(cmds), max(r.issued_at for r in cmds.collect()))
    assert fast == {tuple(norm(x) for x in r) for r in expected}
    values = {(k, f): v for k, f, v, _, _ in fast}
    assert values[("c", None)] == "0" + "".join(str(i % 10) for i in range(300))
    assert values[("p", None)] == "n1+" and values[("n", None)] == "a" and values[("s", None)] == "S!"
    assert values[("e", None)] == "?"  # expired before the APPEND, so re-created


def test_expire_scan_on_a_hot_key(spark):
    # Made-up commands: one key takes thousands of SETEX/EXPIRE commands spread over many
    # sequence buckets, with lapses in between; a hash key loses its fields once it lapses.
    entries = table(spark, ("k", None, "0", 1, None), ("h", "f", "x", 2, T0 + dt.timedelta(seconds=100)),
                    ("h", "g", "y", 3, T0 + dt.timedelta(seconds=100)))
    rows = []
    for i in range(3000):
        seq = 10 + i * 977
        at = T0 + dt.timedelta(seconds=i)
        if i % 500 == 499:
            rows.append(cmd(seq, "EXPIRE", "k", ttl=0, at=at))
        elif i % 3 == 0:
            rows.append(cmd(seq, "SETEX", "k", value=f"v{i}", ttl=5, at=at))
        else:
            rows.append(cmd(seq, "expire", "k", ttl=4, at=at))
    rows += [cmd(5, "EXPIRE", "h", ttl=1000, at=T0 + dt.timedelta(seconds=99)),
             cmd(3_000_000, "SETEX", "h", value="p", ttl=10**6, at=T0 + dt.timedelta(seconds=200))]
    cmds = commands(spark, *rows)
    as_of = "2026-03-01 00:50:00"

    def rows_of(df):
        return {tuple(norm(x) for x in r) for r in df.collect()}

    chosen = [c for c in _log(cmds) if c[6] <= dt.datetime(2026, 3, 1, 0, 50)]
    expected = _literal_replay([tuple(r) for r in entries.select("kv_key", "field", "value", "seq", "expires_at").collect()],
                               chosen, dt.datetime(2026, 3, 1, 0, 50))
    assert rows_of(keyed.expire_as_of(entries, cmds, as_of)) == {tuple(norm(x) for x in r) for r in expected}


@pytest.mark.parametrize("seed", [11, 12, 13, 14, 15])
def test_split_replay_matches_literal_replay_on_random_logs(spark, seed):
    import random
    rnd = random.Random(seed)
    # Made-up table and command log: a hot key plus a few others, with lifetimes short
    # enough that keys lapse and come back many times.
    entries_rows = [("hot", None, "h0", 1, T0 + dt.timedelta(seconds=30)), ("hash", "f", "x", 2, None),
                    ("hash", "g", "y", 3, None), ("plain", None, "p", 4, T0 + dt.timedelta(seconds=5))]
    names = ["SET", "SETNX", "SETEX", "APPEND", "DEL", "EXPIRE", "HSET", "GET"]
    weights = [3, 3, 4, 8, 1, 6, 5, 2]
    rows, seq, now = [], 100, T0
    for _ in range(600):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["hash", "plain", "new1", "new2"])
        name = rnd.choices(names, weights)[0]
        now += dt.timedelta(seconds=rnd.choice([0, 1, 1, 2, 5]))
        ttl = rnd.choice([1, 2, 3, 5, 8, 20]) if name in ("SETEX", "EXPIRE") else None
        field = rnd.choice(["a", "b", "a", "b", None]) if name == "HSET" else None
        rows.append((seq, name if rnd.random() < 0.9 else name.lower(), key, field, f"v{seq}", ttl, now))
        seq += rnd.choice([1, 3, 40000])
    entries = table(spark, *entries_rows)
    cmds = commands(spark, *rows)
    expected = _literal_replay(entries_rows, rows, rows[-1][6])

    def rows_of(df):
        return {tuple(norm(x) for x in r) for r in df.collect()}

    split = rows_of(keyed.replay(entries, cmds))
    assert split == {tuple(norm(x) for x in r) for r in expected}


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_replay_with_times_going_backwards(spark, monkeypatch, seed):
    import random
    rnd = random.Random(seed)
    # Made-up log whose issue times jump backwards, often by more than the lifetimes, some of
    # which are null or over at once: "drop expired keys before every command" holds exactly.
    monkeypatch.setattr(lifetimes, "CHUNK_BITS", 17)
    entries_rows = [("hot", None, "h0", 1, T0 + dt.timedelta(seconds=40)), ("hash", "f", "x", 2, None)]
    names = ["SET", "SETNX", "SETEX", "APPEND", "DEL", "EXPIRE", "HSET", "GET"]
    weights = [3, 3, 4, 8, 1, 6, 5, 6]
    rows, seq, clock = [], 100, T0
    for _ in range(500):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["hash", "k1", "k2"])
        name = rnd.choices(names, weights)[0]
        clock += dt.timedelta(seconds=rnd.choice([0, 1, 2, 3]))
        at = clock - dt.timedelta(seconds=rnd.choice([0, 0, 1, 3, 30, 200]))
        ttl = rnd.choice([0, 1, 4, 8, 60, None]) if name in ("SETEX", "EXPIRE") else None
        field = rnd.choice(["a", "b"]) if name == "HSET" else None
        rows.append((seq, name, key, field, f"v{seq}", ttl, at))
        seq += rnd.choice([1, 2, 50000])
    entries = table(spark, *entries_rows)
    cmds = commands(spark, *rows)

    def rows_of(df):
        return {tuple(norm(x) for x in r) for r in df.collect()}

    expected = {tuple(norm(x) for x in r) for r in _literal_replay(entries_rows, rows, rows[-1][6])}
    assert rows_of(keyed.replay(entries, cmds)) == expected
    as_of = rows[len(rows) // 2][6]
    chosen = [c for c in rows if c[1] in ("SETEX", "EXPIRE") and c[6] <= as_of]
    want = {tuple(norm(x) for x in r) for r in _literal_replay(entries_rows, chosen, as_of)}
    assert rows_of(keyed.expire_as_of(entries, cmds, as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))) == want
