"""Reading a topic log by message key: current values and the context of a record.

A record is identified by ``topic, part_id, msg_offset``; one that was delivered
twice is there as identical rows. Neither operation depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import with_running

#: Buckets of 2^32 microseconds (over an hour) for keys with very many records.
HOUR_BITS = 33


def current_values(records: DataFrame) -> DataFrame:
    """The record with the largest offset per topic, partition and key, unless it is a deletion.

    A null value deletes its key; an empty text is a value. Records without a key are
    left out. Every task keeps one record per key, so frequent keys cost no more than rare ones.
    """
    current = (records.where(F.col("msg_key").isNotNull()).groupBy("topic", "part_id", "msg_key")
               .agg(F.max_by(F.struct("msg_value", "msg_offset", "msg_time"), "msg_offset").alias("r")))
    return current.where(F.col("r.msg_value").isNotNull()).select("topic", "part_id", "msg_key", "r.*")


def with_latest_event(records: DataFrame, topic: str, events: str) -> DataFrame:
    """Each record of ``topic`` with the latest record of topic ``events`` that has its key.

    The event's time is at or before the record's; of equally late ones the largest
    partition and then the largest offset counts. The event columns are null where there
    is none, and for records without a key. Both topics are swept together in the order
    of time, in buckets, so that one key may hold most of the records.
    """
    asked = F.col("topic") == F.lit(topic)
    event = F.struct(F.col("msg_time").alias("event_time"), F.col("part_id").alias("event_part"),
                     F.col("msg_offset").alias("event_offset"), F.col("msg_value").alias("event_value"))
    swept = (records.where(asked | (F.col("topic") == F.lit(events)) & F.col("msg_key").isNotNull())
             .select("part_id", "msg_offset", "msg_key", "msg_time", asked.alias("asked"),
                     F.when(~asked, event).alias("event"),
                     # At the same instant, events come before the records that look for them.
                     (F.unix_micros("msg_time") * 2 + asked.cast("long")).alias("at")))
    found = with_running(swept, ["msg_key"], "at", maxes={"latest": "event"}, bucket_bits=HOUR_BITS)
    return (found.where("asked").dropDuplicates(["part_id", "msg_offset"])
            .select("part_id", "msg_offset", "msg_key", "msg_time", "latest.event_part", "latest.event_offset",
                    "latest.event_time", "latest.event_value"))
