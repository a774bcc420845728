"""Keyed-table jobs over the current table (``kv_entries``) and a command log (``kv_commands``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import keyed
from rillet.operators.ranking import top_n_per
from rillet.sources.tables import read_table

EXPIRY_AS_OF = "2026-03-05 00:00:00"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "kv_entries"), read_table(spark, folder, "kv_commands")


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The table after all SET, SETEX and HSET commands (largest ``seq`` wins per key and field)."""
    return keyed.upsert(*_inputs(spark, folder))


def keyed_insert_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The table after SETNX: absent keys get their first SETNX value."""
    return keyed.insert_absent(*_inputs(spark, folder))


def keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to GET and HGET commands from the table, null on a miss."""
    return keyed.lookup(*_inputs(spark, folder))


def keyed_exists(spark: SparkSession, folder: str) -> DataFrame:
    """EXISTS commands whose key has a row in the table."""
    return keyed.exists(*_inputs(spark, folder))


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The table without the keys of any DEL command."""
    return keyed.delete(*_inputs(spark, folder))


def keyed_append(spark: SparkSession, folder: str) -> DataFrame:
    """The table after APPEND commands in ``seq`` order (hash keys untouched)."""
    return keyed.append(*_inputs(spark, folder))


def keyed_expire(spark: SparkSession, folder: str, as_of: str = EXPIRY_AS_OF) -> DataFrame:
    """Rows alive at ``as_of`` after the SETEX and EXPIRE commands issued up to then."""
    return keyed.expire_as_of(*_inputs(spark, folder), as_of)


def keyed_field_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each hash key's field-to-value map after the bulk writes."""
    return keyed.field_maps(keyed.upsert(*_inputs(spark, folder)))


def keyed_hash_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to HGETALL commands: the map of the key's fields (empty when none)."""
    return keyed.hash_reads(*_inputs(spark, folder))


def keyed_hot_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys that each kind of command is issued for most, with their share of all commands.

    Command names are compared without regard to case and keys exactly.  They show where
    a replay has to split its work.
    """
    commands = read_table(spark, folder, "kv_commands")
    counts = commands.groupBy(F.upper("command").alias("command"), "kv_key").agg(F.count(F.lit(1)).alias("commands"))
    top = top_n_per(counts, ["command"], n, [F.desc("commands"), F.asc("kv_key")])
    return top.select("command", "rank", "kv_key", "commands", (F.col("commands") / F.lit(commands.count())).alias("share"))


def keyed_command_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The table after replaying the whole command log in order, expiry included."""
    return keyed.replay(*_inputs(spark, folder))


# Reference SQL (DuckDB dialect) for the bulk keyed operations; the tests compare with it.

UPSERT_SQL = """
WITH w AS (
  SELECT kv_key, field, value, seq FROM kv_entries
  UNION ALL
  SELECT kv_key, CASE WHEN upper(command) = 'HSET' THEN field END, value, seq
  FROM kv_commands WHERE upper(command) IN ('SET', 'SETEX', 'HSET'))
SELECT kv_key, field, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY kv_key, field ORDER BY seq DESC) AS rn FROM w) WHERE rn = 1
"""

INSERT_ABSENT_SQL = """
WITH s AS (
  SELECT kv_key, value, seq, row_number() OVER (PARTITION BY kv_key ORDER BY seq) AS rn
  FROM kv_commands WHERE upper(command) = 'SETNX' AND kv_key NOT IN (SELECT kv_key FROM kv_entries))
SELECT kv_key, field, value, seq FROM kv_entries
UNION ALL SELECT kv_key, NULL, value, seq FROM s WHERE rn = 1
"""

LOOKUP_SQL = """
SELECT c.seq, c.kv_key, c.f AS field, e.value
FROM (SELECT seq, kv_key, CASE WHEN upper(command) = 'HGET' THEN field END AS f
      FROM kv_commands WHERE upper(command) IN ('GET', 'HGET')) c
LEFT JOIN kv_entries e ON e.kv_key = c.kv_key AND e.field IS NOT DISTINCT FROM c.f
"""

EXISTS_SQL = """
SELECT seq, kv_key FROM kv_commands
WHERE upper(command) = 'EXISTS' AND kv_key IN (SELECT kv_key FROM kv_entries)
"""

DELETE_SQL = """
SELECT kv_key, field, value, seq, expires_at FROM kv_entries
WHERE kv_key NOT IN (SELECT kv_key FROM kv_commands WHERE upper(command) = 'DEL')
"""

APPEND_SQL = """
WITH a AS (
  SELECT kv_key, coalesce(string_agg(value, '' ORDER BY seq), '') AS app, max(seq) AS last_seq
  FROM kv_commands WHERE upper(command) = 'APPEND' GROUP BY kv_key),
hash_only AS (SELECT kv_key FROM kv_entries GROUP BY kv_key HAVING bool_and(field IS NOT NULL)),
upd AS (
  SELECT a.kv_key, CAST(NULL AS VARCHAR) AS field, coalesce(e.value, '') || a.app AS value, a.last_seq AS seq
  FROM a LEFT JOIN kv_entries e ON e.kv_key = a.kv_key AND e.field IS NULL
  WHERE a.kv_key NOT IN (SELECT kv_key FROM hash_only))
SELECT kv_key, field, value, seq FROM kv_entries
WHERE NOT (field IS NULL AND kv_key IN (SELECT kv_key FROM upd))
UNION ALL SELECT kv_key, field, value, seq FROM upd
"""

HOT_KEYS_SQL = """
WITH counts AS (SELECT upper(command) AS command, kv_key, count(*) AS commands FROM kv_commands GROUP BY ALL)
SELECT command, CAST(row_number() OVER (PARTITION BY command ORDER BY commands DESC, kv_key) AS INTEGER) AS rank,
       kv_key, commands, commands / (SELECT count(*) FROM kv_commands) AS share
FROM counts QUALIFY rank <= 10
"""
