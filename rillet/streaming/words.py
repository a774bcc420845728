"""Streaming word counts: per batch, running, and in sliding windows.

All of them take a streaming DataFrame with a text column, so the same job
runs on a watched folder, a socket or a topic.  Results go to per-batch
folders (see ``rillet.streaming.sinks``); ``*_result`` helpers read the
folders back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.tokens import split_tokens
from rillet.streaming.sinks import (BatchHooks, batch_writer, latest_per_key, read_batches,
                                    run_to_end, write_batch, batch_path)

COUNT_SCHEMA = "word STRING, count BIGINT"
BATCH_COUNT_SCHEMA = "batch_time TIMESTAMP, word STRING, count BIGINT"
WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"


def _words(stream: DataFrame, text: Column, *keep: Column) -> DataFrame:
    return stream.select(*keep, F.explode(split_tokens(text)).alias("word"))


def per_batch_counts(stream: DataFrame, text: Column, batch_time: Column, out_path: str,
                     checkpoint: str, show_rows: int = 10, hooks: BatchHooks | None = None,
                     processing_time: str | None = None):
    """Word counts of each batch on its own, with no state carried between batches.

    ``batch_time`` names the batch a row belongs to (the arrival tick).  Each
    micro-batch is counted by ``(batch_time, word)`` and written to its own
    folder; the first ``show_rows`` rows of it are printed.  Should one tick
    straddle two micro-batches, reading the result sums the pieces.  For a
    live socket, whose lines carry no time, pass ``F.current_timestamp()``
    with ``processing_time`` set to the batch interval: every micro-batch is
    then one tick of the processing clock.
    """
    hooks = hooks or BatchHooks()
    spark = stream.sparkSession

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = (_words(df, text, batch_time.alias("batch_time"))
                  .groupBy("batch_time", "word").agg(F.count(F.lit(1)).alias("count")))
        write_batch(counts, out_path, batch_id)
        hooks.output_done(batch_id)
        if show_rows:
            spark.read.parquet(batch_path(out_path, batch_id)).show(show_rows, truncate=False)

    return run_to_end(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint),
                      processing_time)


def per_batch_result(spark: SparkSession, out_path: str) -> DataFrame:
    """``batch_time, word, count`` from the batch folders (pieces of one tick summed)."""
    batches = read_batches(spark, out_path, BATCH_COUNT_SCHEMA)
    return batches.groupBy("batch_time", "word").agg(F.sum("count").cast("bigint").alias("count"))


def running_counts(stream: DataFrame, text: Column, out_path: str, checkpoint: str,
                   hooks: BatchHooks | None = None, processing_time: str | None = None):
    """Running total per word in checkpointed state; each batch emits the totals it changed."""
    totals = _words(stream, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_to_end(totals.writeStream.outputMode("update")
                      .foreachBatch(batch_writer(out_path, hooks))
                      .option("checkpointLocation", checkpoint), processing_time)


def running_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Final ``word, count``: each word's total from the last batch that changed it."""
    return latest_per_key(read_batches(spark, out_path, COUNT_SCHEMA), ["word"], ["count"])


def sliding_counts(stream: DataFrame, text: Column, time_col: str, out_path: str, checkpoint: str,
                   window: str = "10 seconds", slide: str = "5 seconds",
                   watermark: str | None = None, hooks: BatchHooks | None = None,
                   processing_time: str | None = None):
    """Word counts in sliding event-time windows.

    Each batch emits the windows it changed, those still open included; ``sliding_result``
    reads the last value of each back.  Without ``watermark`` every window stays open, so rows
    arriving hours late still count (the complete result) and the state grows with the
    windows seen.  With ``watermark`` the state is bounded: a window is forgotten once the
    watermark passes its end, and rows that only belong to such windows are dropped.
    """
    timed = stream.where(F.col(time_col).isNotNull())
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    words = _words(timed, text, F.col(time_col))
    counts = (words.groupBy(F.window(time_col, window, slide).alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "count"))
    return run_to_end(counts.writeStream.outputMode("update")
                      .foreachBatch(batch_writer(out_path, hooks))
                      .option("checkpointLocation", checkpoint), processing_time)


def sliding_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Final count per window and word: the value from the last batch that changed it."""
    return latest_per_key(read_batches(spark, out_path, WINDOW_COUNT_SCHEMA),
                          ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count")
