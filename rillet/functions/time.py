"""Epoch-aligned time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / (seconds * 1_000_000)) * (seconds * 1_000_000))
