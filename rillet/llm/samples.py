"""A bounded sample of labelled documents for training a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches


def labelled_sample(docs: DataFrame, labels: DataFrame, features: Column, rows: int,
                    id_col: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents with their ``features``, chosen by a hash of the id.

    The labels are cut to the sample before the join, so their broadcast has a fixed
    bound and the texts stay where they are.
    """
    total = labels.count()
    share = min(1.0, rows / total) if total else 1.0
    chosen = labels.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return text_batches(docs).join(F.broadcast(chosen), id_col).withColumn("features", features)
