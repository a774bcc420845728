"""Word counting over text files, topic records and agent events.

Tokens follow ``rillet.functions.split_tokens``: single-space split, trailing
empty tokens dropped, no case folding or normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.tokens import split_tokens
from rillet.operators.sketches import distinct_estimate, frequent_items
from rillet.sinks.files import write_text_new
from rillet.sources.files import read_text_lines
from rillet.sources.tables import read_table

TICK_SECONDS = 2


def tokens(df: DataFrame, line_col: str, *keep: str) -> DataFrame:
    """One row per token of ``line_col`` as ``word``, keeping the ``keep`` columns."""
    return df.select(*keep, F.explode(split_tokens(line_col)).alias("word"))


def count_words(df: DataFrame, line_col: str, *keys: str) -> DataFrame:
    """``*keys, word, count``: token occurrences per key (partial, then final aggregate)."""
    return tokens(df, line_col, *keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def count_line(word: str = "word", count: str = "count"):
    """The ``(word,count)`` text form of one count."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")"))


def word_count_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words of every text line under ``input_path``.

    The counts are written as ``(word,count)`` lines to ``output_path``, which
    must not exist yet.  Returns ``word, count, line`` read back from the
    written files, so the result is what the folder holds.
    """
    counts = count_words(read_text_lines(spark, input_path), "value")
    write_text_new(counts.select(count_line().alias("line")), "line", output_path)
    written = read_text_lines(spark, output_path)
    # Tokens may hold commas but never end in ",<digits>)": split at the last comma.
    m = F.regexp_extract("value", "(?s)^\\((.*),([0-9]+)\\)\\z", 1)
    c = F.regexp_extract("value", "(?s)^\\((.*),([0-9]+)\\)\\z", 2)
    return written.select(m.alias("word"), c.cast("bigint").alias("count"), F.col("value").alias("line"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count`` over every ``word_files`` line (files delivered twice included)."""
    return count_words(read_table(spark, folder, "word_files"), "line")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every text line, with its file, line and 1-based position."""
    lines = read_table(spark, folder, "word_files")
    return lines.select("file_name", "line_no",
                        F.posexplode(split_tokens("line")).alias("pos", "token")).select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def topic_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words per topic over records counted once each; tombstones skipped.

    Redelivered records are identical rows, so ``distinct`` removes them
    before tokenizing.
    """
    records = (read_table(spark, folder, "topic_records")
               .select("topic", "part_id", "msg_offset", "msg_value")
               .where(F.col("msg_value").isNotNull())
               .distinct())
    return count_words(records, "msg_value", "topic")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (theta sketch) and the exact number of tokens."""
    t = tokens(read_table(spark, folder, "word_files"), "line")
    return t.agg(distinct_estimate(F.col("word"), strings=True).cast("double").alias("words"),
                 F.count(F.lit(1)).alias("tokens"))


def heavy_hitter_words(spark: SparkSession, folder: str, min_share: float = 0.01,
                       exclude_below: float = 0.009) -> DataFrame:
    """Words holding at least ``min_share`` of all tokens, with estimated counts.

    One pass with a frequent-items sketch; the report threshold sits halfway
    between the share that must be reported and the share that must not.
    """
    t = tokens(read_table(spark, folder, "word_files"), "line")
    return frequent_items(t, "word", min_share, (min_share + exclude_below) / 2)


def window_of_running_totals(lines: DataFrame, time_col: str, line_col: str,
                             window_ticks: int = 5) -> DataFrame:
    """Sliding sum of running word totals over the last ``window_ticks`` ticks.

    Ticks are ``TICK_SECONDS`` long and aligned to the Unix epoch.  With
    ``R(w, t)`` the occurrences of ``w`` up to tick ``t`` and ``T`` the last
    tick holding a line, the window total is ``sum_{i<n} R(w, T-i)``.  An
    occurrence in tick ``t`` is counted once by every ``R(w, T-i)`` with
    ``T-i >= t``, that is ``min(n, T - t + 1)`` times, so the total is one
    weighted aggregate: no grid of words by ticks and no per-tick state.
    """
    ticks = lines.select(
        F.floor(F.unix_micros(time_col) / (TICK_SECONDS * 1_000_000)).alias("tick"), line_col)
    last_tick = ticks.agg(F.max("tick")).first()[0]
    if last_tick is None:
        return lines.sparkSession.createDataFrame([], "window_end TIMESTAMP, word STRING, total BIGINT")
    weight = F.least(F.lit(window_ticks), F.lit(last_tick) - F.col("tick") + 1)
    return (tokens(ticks, line_col, "tick").groupBy("word").agg(F.sum(weight).cast("bigint").alias("total"))
            .where(F.col("total") > 0)
            .select(F.timestamp_seconds(F.lit((last_tick + 1) * TICK_SECONDS)).alias("window_end"),
                    "word", "total"))


def windowed_running_totals(spark: SparkSession, folder: str, window_ticks: int = 5) -> DataFrame:
    """The final 10-second window of running word totals over ``word_files``."""
    return window_of_running_totals(read_table(spark, folder, "word_files"), "arrived_at", "line",
                                    window_ticks)


def decode_event_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Agent events with their binary body decoded and trimmed to a text line."""
    from rillet.functions.text import decode_body
    events = read_table(spark, folder, "agent_events")
    return events.select("agent_host", "received_at", "event_time", decode_body("body").alias("text"))


# Reference SQL (DuckDB dialect) for the word jobs; the tests compare with it.

_TOKENS_SQL = """
CASE WHEN {line} <> '' AND rtrim({line}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({line}, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS_SQL.format(line='line')}) AS word FROM word_files)
SELECT word, count(*) AS count, '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM t GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS_SQL.format(line='line')}) AS word FROM word_files)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_TOKENS_SQL.format(line='line')} AS toks FROM word_files)
SELECT file_name, line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos, unnest(toks) AS token
FROM l
"""

TOPIC_WORD_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM topic_records WHERE msg_value IS NOT NULL),
t AS (SELECT topic, unnest({_TOKENS_SQL.format(line='msg_value')}) AS word FROM r)
SELECT topic, word, count(*) AS count FROM t GROUP BY topic, word
"""

BATCH_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT arrived_at, unnest({_TOKENS_SQL.format(line='line')}) AS word FROM word_files)
SELECT arrived_at AS batch_time, word, count(*) AS count FROM t GROUP BY arrived_at, word
"""

SLIDING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT CAST(floor(epoch(arrived_at) / 5) AS BIGINT) * 5 AS slot,
                  unnest({_TOKENS_SQL.format(line='line')}) AS word FROM word_files),
w AS (SELECT slot AS start_s, word FROM t UNION ALL SELECT slot - 5 AS start_s, word FROM t)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 10) AS window_end, word, count(*) AS count
FROM w GROUP BY start_s, word
"""

WINDOWED_RUNNING_TOTALS_SQL = f"""
WITH t AS (SELECT CAST(floor(epoch_us(arrived_at) / 2000000) AS BIGINT) AS tick,
                  unnest({_TOKENS_SQL.format(line='line')}) AS word FROM word_files),
weighted AS (
  SELECT word, least(5, (SELECT CAST(floor(max(epoch_us(arrived_at)) / 2000000) AS BIGINT) FROM word_files)
                        - tick + 1) AS w
  FROM t)
SELECT to_timestamp(((SELECT CAST(floor(max(epoch_us(arrived_at)) / 2000000) AS BIGINT) FROM word_files) + 1) * 2)
         AS window_end,
       word, CAST(sum(w) AS BIGINT) AS total
FROM weighted GROUP BY word HAVING sum(w) > 0
"""


def word_file_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Text files whose lines repeat an earlier file's lines exactly: ``file_name, original,
    lines, delay_seconds``.

    Every file gets a content fingerprint (line count and two order-independent
    sums of 64-bit line hashes), so files are matched by grouping, never in
    pairs.  The first arrival per fingerprint is a partial aggregate; later
    arrivals with the same fingerprint are redeliveries that a file stream
    would count again.
    """
    lines = read_table(spark, folder, "word_files")
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"))
    fingerprint = ["lines", "h1", "h2"]
    firsts = files.groupBy(*fingerprint).agg(
        F.min_by(F.struct("file_name", "arrived_at"), F.struct("arrived_at", "file_name")).alias("first"))
    return (files.join(firsts, fingerprint)
            .where(F.col("file_name") != F.col("first.file_name"))
            .select("file_name", F.col("first.file_name").alias("original"), "lines",
                    (F.unix_seconds("arrived_at") - F.unix_seconds("first.arrived_at")).alias("delay_seconds")))


def agent_event_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent host and hour of arrival: events delivered more than once as identical rows,
    and how many extra copies arrived."""
    events = read_table(spark, folder, "agent_events")
    copies = (events.groupBy("agent_host", "received_at", "event_time", "body")
              .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    return (copies.groupBy("agent_host", F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies")))
