"""Reports on the topic log and its offset ledger: positions, lag, current values and context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import offsets, topic_log
from rillet.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open offset range and distinct records per topic partition of the whole log."""
    return offsets.offset_ranges(_records(spark, folder))


def offset_ledger_export(spark: SparkSession, folder: str, group: str = "wordcount-live") -> DataFrame:
    """Ledger entries (key, field, next offset as text) a group writes after reading the whole log."""
    return offsets.ledger_entries(offsets.offset_ranges(_records(spark, folder)), group)


def ledger_latest_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Current next offset per group, topic and partition: the latest write wins, rewinds included."""
    return offsets.latest_offsets(_commits(spark, folder))


def resume_start_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each group resumes in every partition of its topics (ledger, else the log start)."""
    return offsets.resume_positions(_records(spark, folder), offsets.latest_offsets(_commits(spark, folder)))


def records_to_resume(spark: SparkSession, folder: str, group: str = "area-loader") -> DataFrame:
    """The distinct records ``group`` still has to consume from its resume positions."""
    positions = resume_start_offsets(spark, folder).where(F.col("group_id") == F.lit(group))
    return offsets.records_from(_records(spark, folder), positions)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Offset distance and pending distinct records behind each committed position."""
    return offsets.lag_per_partition(_records(spark, folder), offsets.latest_offsets(_commits(spark, folder)))


def ledger_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger writes that moved a position backwards, with the offsets before and after."""
    return offsets.rewinds(_commits(spark, folder))


def consumer_rereads(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each group read again, per partition, to measure repeated consumption."""
    return offsets.rereads(_records(spark, folder), _commits(spark, folder))


def consumer_group_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets gained and time since the previous write per ledger batch, to see which groups fall behind."""
    return offsets.batch_advances(_commits(spark, folder))


def topic_key_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The topic log as a table: each key's current value per partition, deleted keys left out."""
    return topic_log.current_values(_records(spark, folder))


def audit_event_context(spark: SparkSession, folder: str, topic: str = "audit-trail",
                        events: str = "app-events") -> DataFrame:
    """For each audit record the same user's latest application event before it, to see what led to it."""
    return topic_log.with_latest_event(_records(spark, folder), topic, events)


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what each report returns; the tests compare the jobs with it.

_LEDGER_PARSED_SQL = r"""
parsed AS (
  SELECT commit_id,
         regexp_replace(ledger_key, '^\s+|\s+$', '', 'g') AS k,
         regexp_replace(field, '^\s+|\s+$', '', 'g') AS f,
         CAST(trim(offset_value) AS BIGINT) AS until_offset, batch_id, committed_at
  FROM offset_commits),
typed AS (
  SELECT commit_id,
         left(k, length(k) - length(string_split(k, '::')[-1]) - 2) AS group_id,
         string_split(k, '::')[-1] AS topic,
         CAST(string_split(f, '::')[-1] AS INTEGER) AS part_id,
         until_offset, batch_id, committed_at
  FROM parsed),
latest AS (
  SELECT group_id, topic, part_id, until_offset, batch_id, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, part_id ORDER BY commit_id DESC) AS rn
    FROM typed) WHERE rn = 1)"""

_RESUME_SQL = _LEDGER_PARSED_SQL + r""",
starts AS (SELECT topic, part_id, min(msg_offset) AS log_start FROM topic_records GROUP BY topic, part_id),
group_topics AS (SELECT DISTINCT group_id, topic FROM latest),
resume AS (
  SELECT g.group_id, g.topic, s.part_id,
         coalesce(l.until_offset, s.log_start) AS start_offset,
         l.until_offset IS NOT NULL AS from_ledger
  FROM group_topics g JOIN starts s ON s.topic = g.topic
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l.part_id = s.part_id),
distinct_records AS (
  SELECT DISTINCT topic, part_id, msg_offset, msg_key, msg_value, msg_time FROM topic_records)"""

OFFSET_RANGES_SQL = """
SELECT topic, part_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(DISTINCT msg_offset) AS records
FROM topic_records GROUP BY topic, part_id
"""

OFFSET_LEDGER_EXPORT_SQL = """
SELECT 'wordcount-live::' || topic AS ledger_key,
       'wordcount-live::' || topic || '::' || CAST(part_id AS VARCHAR) AS field,
       CAST(max(msg_offset) + 1 AS VARCHAR) AS offset_value
FROM topic_records GROUP BY topic, part_id
"""

LEDGER_LATEST_OFFSETS_SQL = "WITH " + _LEDGER_PARSED_SQL + "\nSELECT * FROM latest"

LEDGER_REWINDS_SQL = "WITH " + _LEDGER_PARSED_SQL + """,
w AS (SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, part_id ORDER BY commit_id) AS previous_offset
      FROM typed)
SELECT commit_id, group_id, topic, part_id, previous_offset, until_offset AS offset
FROM w WHERE until_offset < previous_offset
"""

RESUME_START_OFFSETS_SQL = "WITH " + _RESUME_SQL + "\nSELECT * FROM resume"

RECORDS_TO_RESUME_SQL = "WITH " + _RESUME_SQL + """
SELECT d.topic, d.part_id, d.msg_offset, d.msg_key, d.msg_value, d.msg_time
FROM distinct_records d JOIN resume r ON r.topic = d.topic AND r.part_id = d.part_id
WHERE r.group_id = 'area-loader' AND d.msg_offset >= r.start_offset
"""

CONSUME_ONCE_SQL = "WITH " + _RESUME_SQL + """
SELECT d.topic, d.part_id, d.msg_offset,
       'offset: ' || CAST(d.msg_offset AS VARCHAR) || ' value:' || coalesce(d.msg_value, 'null') AS line
FROM distinct_records d JOIN resume r ON r.topic = d.topic AND r.part_id = d.part_id
WHERE r.group_id = 'area-loader' AND d.msg_offset >= r.start_offset
"""

CONSUME_EARLIEST_SQL = "WITH " + _RESUME_SQL + """
SELECT d.topic, d.part_id, d.msg_offset,
       'offset: ' || CAST(d.msg_offset AS VARCHAR) || ' value:' || coalesce(d.msg_value, 'null') AS line
FROM distinct_records d
WHERE d.topic IN (SELECT topic FROM latest WHERE group_id = 'area-loader')
"""

CONSUMER_LAG_SQL = "WITH " + _LEDGER_PARSED_SQL + """,
ends AS (SELECT topic, part_id, max(msg_offset) + 1 AS log_end FROM topic_records GROUP BY topic, part_id),
offs AS (SELECT DISTINCT topic, part_id, msg_offset FROM topic_records)
SELECT l.group_id, l.topic, l.part_id, l.until_offset, e.log_end, e.log_end - l.until_offset AS lag,
       (SELECT count(*) FROM offs o
        WHERE o.topic = l.topic AND o.part_id = l.part_id AND o.msg_offset >= l.until_offset) AS pending
FROM latest l JOIN ends e ON e.topic = l.topic AND e.part_id = l.part_id
"""

# A group that the ledger doesn't know, subscribing to two topics on 4 March.
FIRST_START_SQL = """
WITH starts AS (
  SELECT topic, part_id, min(msg_offset) AS start_offset FROM topic_records
  WHERE topic IN ('geo-hits', 'audit-trail') AND msg_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
  GROUP BY topic, part_id)
SELECT DISTINCT r.topic, r.part_id, r.msg_offset,
       'offset: ' || CAST(r.msg_offset AS VARCHAR) || ' value:' || coalesce(r.msg_value, 'null') AS line
FROM topic_records r JOIN starts s ON s.topic = r.topic AND s.part_id = r.part_id
WHERE r.msg_offset >= s.start_offset
"""

CONSUME_LIVE_SQL = "WITH " + _RESUME_SQL + """
SELECT d.topic, d.part_id, min(d.msg_offset) AS first_offset, max(d.msg_offset) AS last_offset,
       count(*) AS records, max(d.msg_offset) + 1 AS next_offset
FROM distinct_records d JOIN resume r ON r.topic = d.topic AND r.part_id = d.part_id
WHERE r.group_id = 'wordcount-live' AND d.msg_offset >= r.start_offset
GROUP BY d.topic, d.part_id
"""

# Reads of every record one by one, from each pair of successive writes.
CONSUMER_REREADS_SQL = "WITH " + _LEDGER_PARSED_SQL + """,
reads AS (
  SELECT group_id, topic, part_id, until_offset AS b,
         lag(until_offset) OVER (PARTITION BY group_id, topic, part_id ORDER BY commit_id) AS a FROM typed),
offs AS (SELECT DISTINCT topic, part_id, msg_offset FROM topic_records),
times AS (
  SELECT r.group_id, r.topic, r.part_id, o.msg_offset, count(*) AS n
  FROM reads r JOIN offs o ON o.topic = r.topic AND o.part_id = r.part_id
   AND o.msg_offset < r.b AND (r.a IS NULL OR o.msg_offset >= r.a)
  GROUP BY ALL)
SELECT l.group_id, l.topic, l.part_id, count(t.n) AS records, count(*) FILTER (t.n > 1) AS reread,
       CAST(coalesce(sum(t.n - 1), 0) AS BIGINT) AS extra_reads
FROM latest l LEFT JOIN times t ON t.group_id = l.group_id AND t.topic = l.topic AND t.part_id = l.part_id
WHERE EXISTS (SELECT 1 FROM offs o WHERE o.topic = l.topic AND o.part_id = l.part_id)
GROUP BY l.group_id, l.topic, l.part_id
"""

CONSUMER_GROUP_THROUGHPUT_SQL = "WITH " + _LEDGER_PARSED_SQL + """,
w AS (
  SELECT *, until_offset - lag(until_offset) OVER (PARTITION BY group_id, topic, part_id ORDER BY commit_id) AS gained,
         epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (PARTITION BY group_id, topic ORDER BY commit_id)) AS gap
  FROM typed)
SELECT group_id, topic, batch_id, CAST(sum(gained) AS BIGINT) AS advanced,
       first(gap ORDER BY commit_id) AS gap_us
FROM w GROUP BY group_id, topic, batch_id
"""

TOPIC_KEY_SNAPSHOT_SQL = """
SELECT topic, part_id, msg_key, msg_value, msg_offset, msg_time FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, part_id, msg_key ORDER BY msg_offset DESC) AS nth
  FROM topic_records WHERE msg_key IS NOT NULL)
WHERE nth = 1 AND msg_value IS NOT NULL
"""

AUDIT_EVENT_CONTEXT_SQL = """
SELECT part_id, msg_offset, msg_key, msg_time, event_part, event_offset, event_time, event_value FROM (
  SELECT a.*, e.part_id AS event_part, e.msg_offset AS event_offset, e.msg_time AS event_time,
         e.msg_value AS event_value,
         row_number() OVER (PARTITION BY a.part_id, a.msg_offset
                            ORDER BY e.msg_time DESC NULLS LAST, e.part_id DESC, e.msg_offset DESC) AS nth
  FROM topic_records a
  LEFT JOIN topic_records e ON e.topic = 'app-events' AND e.msg_key = a.msg_key AND e.msg_time <= a.msg_time
  WHERE a.topic = 'audit-trail')
WHERE nth = 1
"""
