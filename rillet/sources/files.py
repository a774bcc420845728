"""Batch readers for the file formats the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The customer CSV: header line, comma separator, double quotes around values
# and a doubled double quote inside them; every column is read as a string.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value STRING``, one row per ``\\n``-terminated line of every file.

    Only LF ends a line, so a CR inside a line stays part of its text.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_strings(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A header CSV with every column as a string (no type inference)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines read with an explicit schema (missing fields are null)."""
    return spark.read.schema(schema).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A database table through Spark's JDBC source (filters and columns pushed down)."""
    return spark.read.jdbc(url, table, properties=properties or {})
