"""Current values and context of keyed topic records.

Every record in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from rillet.operators import topic_log

SCHEMA = "topic string, part_id int, msg_offset long, msg_key string, msg_value string, msg_time timestamp"
START = dt.datetime(2024, 5, 1)


def _records(rnd: random.Random, count: int) -> list[tuple]:
    """Records of two topics with one very busy key, equal times and rows delivered twice."""
    rows = [(rnd.choice(["audit", "app", "other"]), rnd.randrange(3), n,
             rnd.choice(["busy", "busy", "busy", "a", "b", "", None]), rnd.choice(["x", "y", "", None]),
             START + dt.timedelta(minutes=rnd.randrange(600))) for n in range(count)]
    rows += rnd.sample(rows, count // 5)
    rnd.shuffle(rows)
    return rows


def test_current_values_match_a_replay(spark):
    rows = _records(random.Random(1), 400)
    want = {}
    for topic, part, offset, key, value, time in sorted(rows, key=lambda r: r[2]):
        if key is not None:
            want[topic, part, key] = (value, offset, time)
    got = topic_log.current_values(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((*k, *v) for k, v in want.items() if v[0] is not None)


def test_latest_event_matches_a_search_through_all_events(spark):
    rows = _records(random.Random(2), 500)
    want = {}
    for topic, part, offset, key, _, time in rows:
        if topic == "audit":
            events = [(r[5], r[1], r[2], r[4]) for r in rows
                      if r[0] == "app" and key is not None and r[3] == key and r[5] <= time]
            at, event_part, event_offset, value = max(events, key=lambda e: e[:3], default=(None,) * 4)
            want[part, offset] = (key, time, event_part, event_offset, at, value)
    got = topic_log.with_latest_event(spark.createDataFrame(rows, SCHEMA), "audit", "app").collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_no_records(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topic_log.current_values(empty).count() == 0
    assert topic_log.with_latest_event(empty, "audit", "app").count() == 0
