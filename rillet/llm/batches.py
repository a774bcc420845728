"""Bounded Arrow batches for operators that read whole texts in Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 1_000


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting its session's Arrow batches to ``ROWS`` rows.

    Documents are long rows: with Spark's default of 10,000, a batch of texts and its
    copies take hundreds of megabytes in every Python worker. A lower limit stays.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= ROWS:
        conf.set(key, str(ROWS))
    return df


def text_groups(texts: pa.Array, size: int) -> Iterator[tuple[int, list]]:
    """Consecutive texts of at most ``size`` bytes together, with the position of the first.

    A longer text is a group by itself; nulls stay null.
    """
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)) if len(texts) else []
    first, total = 0, 0
    for at, own in enumerate(sizes):
        if at > first and total + own > size:
            yield first, texts.slice(first, at - first).to_pylist()
            first, total = at, 0
        total += own
    if first < len(texts):
        yield first, texts.slice(first).to_pylist()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
