"""Batch jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rillet.plans import addresses, keyed, ledger, words
from tests.compare import assert_same
from tests.conftest import duck, table_folder

CASES = [
    ("tokenize_lines", words.tokenize_lines, words.TOKENIZE_LINES_SQL, False),
    ("word_counts", words.word_counts, words.RUNNING_WORD_COUNT_SQL, False),
    ("topic_word_counts", words.topic_word_counts, words.TOPIC_WORD_COUNTS_SQL, False),
    ("windowed_running_totals", words.windowed_running_totals, words.WINDOWED_RUNNING_TOTALS_SQL, False),
    ("address_pair_counts", addresses.address_pair_counts, addresses.ADDRESS_PAIR_COUNTS_SQL, True),
    ("address_nonnull_counts", addresses.address_nonnull_counts, addresses.ADDRESS_NONNULL_COUNTS_SQL, True),
    ("customer_json_export", addresses.customer_json_export, addresses.CUSTOMER_ROWS_SQL, False),
    ("customer_table_export", addresses.customer_table_export, addresses.CUSTOMER_ROWS_SQL, False),
    ("customer_csv_roundtrip", addresses.customer_csv_roundtrip, addresses.CUSTOMER_CSV_ROUNDTRIP_SQL, False),
    ("offset_ranges", ledger.offset_ranges, ledger.OFFSET_RANGES_SQL, False),
    ("offset_ledger_export", ledger.offset_ledger_export, ledger.OFFSET_LEDGER_EXPORT_SQL, False),
    ("ledger_latest_offsets", ledger.ledger_latest_offsets, ledger.LEDGER_LATEST_OFFSETS_SQL, False),
    ("resume_start_offsets", ledger.resume_start_offsets, ledger.RESUME_START_OFFSETS_SQL, False),
    ("records_to_resume", ledger.records_to_resume, ledger.RECORDS_TO_RESUME_SQL, False),
    ("consumer_lag", ledger.consumer_lag, ledger.CONSUMER_LAG_SQL, False),
    ("ledger_rewinds", ledger.ledger_rewinds, ledger.LEDGER_REWINDS_SQL, False),
    ("consumer_rereads", ledger.consumer_rereads, ledger.CONSUMER_REREADS_SQL, False),
    ("consumer_group_throughput", ledger.consumer_group_throughput, ledger.CONSUMER_GROUP_THROUGHPUT_SQL, False),
    ("topic_key_snapshot", ledger.topic_key_snapshot, ledger.TOPIC_KEY_SNAPSHOT_SQL, False),
    ("audit_event_context", ledger.audit_event_context, ledger.AUDIT_EVENT_CONTEXT_SQL, False),
    ("keyed_hot_keys", keyed.keyed_hot_keys, keyed.HOT_KEYS_SQL, False),
    ("keyed_upsert", keyed.keyed_upsert, keyed.UPSERT_SQL, False),
    ("keyed_insert_absent", keyed.keyed_insert_absent, keyed.INSERT_ABSENT_SQL, False),
    ("keyed_lookup", keyed.keyed_lookup, keyed.LOOKUP_SQL, False),
    ("keyed_exists", keyed.keyed_exists, keyed.EXISTS_SQL, False),
    ("keyed_delete", keyed.keyed_delete, keyed.DELETE_SQL, False),
    ("keyed_append", keyed.keyed_append, keyed.APPEND_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql, ordered):
    folder = table_folder(scale)
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)
