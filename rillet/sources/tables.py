"""Reading the named Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files.

    Parquet keeps column pruning and filter pushdown available to every plan
    built on top of the returned DataFrame.
    """
    return spark.read.parquet(table_path(folder, name))
