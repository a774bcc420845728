"""Running hits per area over an access-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ranges import RangeIndex, area_label
from rillet.plans.geo import parse_log_lines
from rillet.streaming.sinks import BatchHooks, batch_writer, latest_per_key, read_batches, run_to_end

AREA_SCHEMA = "area STRING, num BIGINT"


def running_area_hits(log_stream: DataFrame, index: RangeIndex, out_path: str, quarantine_path: str,
                      checkpoint: str, hooks: BatchHooks | None = None,
                      processing_time: str | None = None):
    """Parse, quarantine, geolocate and count hits per area as log lines arrive.

    Two queries share the source: one appends rejected lines (with their
    reason) to the quarantine through the exactly-once file sink, the other
    keeps a running count per area in checkpointed state and writes the
    changed totals of every batch.  Rules are a static table joined to the
    stream by broadcast when small enough.
    """
    parsed = parse_log_lines(log_stream)
    rejects = (parsed.where(F.col("reason").isNotNull()).writeStream.format("parquet")
               .option("path", quarantine_path)
               .option("checkpointLocation", f"{checkpoint}/quarantine"))
    located = index.lookup(parsed.where(F.col("reason").isNull()).select("ip_num"))
    totals = (located.groupBy(area_label(F.col("province"), F.col("city"), F.col("matched")).alias("area"))
              .agg(F.count(F.lit(1)).alias("num")))
    counts = (totals.writeStream.outputMode("update")
              .foreachBatch(batch_writer(out_path, hooks))
              .option("checkpointLocation", f"{checkpoint}/totals"))
    if processing_time:
        return run_to_end(rejects, processing_time), run_to_end(counts, processing_time)
    queries = [w.trigger(availableNow=True).start() for w in (rejects, counts)]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries


def running_area_result(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_path, AREA_SCHEMA), ["area"], ["num"])
