"""Writers for text, CSV, JSON, catalog tables and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # Quote every value so that commas, quotes, line breaks and edge spaces
    # survive any reader; keep edge spaces instead of trimming them.
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_ROWS_PER_FILE = 500_000


def write_text_new(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as text lines; fail if ``path`` already exists."""
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV.  Pass ``mode='overwrite'`` only for a folder this job owns.

    Values may hold line breaks, so a file is read by a single task: files are kept small.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines; null columns are left out of their objects.

    Pass ``mode='overwrite'`` only for a folder this job owns.
    """
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a managed catalog table's contents (its storage belongs to the catalog)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a managed catalog table, creating it on first use."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str,
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write through Spark's JDBC writer: batched inserts, one connection per task.

    ``mode='overwrite'`` truncates instead of dropping so that column types and
    grants set up by the database owner survive a replace.
    """
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
