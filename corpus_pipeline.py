"""Clean and pack a training corpus: ``run(spark, folder)`` applies STAGES to its documents.

Every stage takes ``(spark, docs, folder)`` and returns the documents that go on; each
result is written to the shared scratch folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontaminate, jaccard, packing, quality, secrets
from rillet.llm.columns import free_name
from rillet.llm.queries import default_tokenizer, held_out
from rillet.session import materialize
from rillet.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.3 or more."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = quality.train_quality(docs, labels)
    score = free_name(docs, "score")
    return quality.score_quality(model, docs, score_col=score).where(F.col(score) >= 0.3).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard.drop_near_duplicates(docs).select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly repeat the benchmark go."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their credentials masked."""
    return secrets.redact_secrets(docs).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in windows of 4096 tokens, with their token ids."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", remove_benchmark),
    ("secret scan", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of a folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
