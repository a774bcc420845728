"""CSV and JSON exports keep every value (a made-up customer table with awkward texts)."""

from __future__ import annotations

import collections

from rillet.plans.addresses import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from rillet.session import new_run_dir
from rillet.sinks.files import write_csv, write_json_lines
from rillet.sources.files import read_csv_strings, read_json_lines

# Made up for the test: no real people or addresses.
ROWS = [
    ("1", "Ann", "Lee", "a@x.invalid", "XX", "1 Main, Apt 2", "Avon", "ZA", "00123"),
    ("2", "Bo", None, "b@x.invalid", "XX", 'The "Old" Mill', "Bath", None, None),
    ("3", " lead", "trail ", "c@x.invalid", "XX", "line\nbreak", "東京", "QN", "1"),
    ("3", " lead", "trail ", "c@x.invalid", "XX", "line\nbreak", "東京", "QN", "1"),
    ("4", "", "   ", "d@x.invalid", "XX", None, None, "ZB", ""),
    ("5", "é́", "back\\slash", 'q"', "XX", ",", '"', "\t", "x\r\ny"),
]


def test_csv_round_trip_keeps_values(spark):
    path = new_run_dir(spark, "test-csv") + "/csv"
    write_csv(spark.createDataFrame(ROWS, CUSTOMER_SCHEMA), path)
    back = collections.Counter(tuple(r) for r in read_csv_strings(spark, path, CUSTOMER_SCHEMA).collect())
    expected = collections.Counter(tuple(None if v == "" else v for v in row) for row in ROWS)
    assert back == expected


def test_json_export_replaces_and_keeps_nulls(spark):
    path = new_run_dir(spark, "test-json") + "/json"
    df = spark.createDataFrame(ROWS, CUSTOMER_SCHEMA)
    write_json_lines(df, path)
    write_json_lines(df, path, mode="overwrite")
    back = read_json_lines(spark, path, CUSTOMER_SCHEMA).select(*CUSTOMER_COLUMNS)
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(ROWS)
