"""Customer CSV: street and city pair counts, and exports to JSON, CSV and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import new_run_dir
from rillet.sinks.files import replace_table, write_csv, write_json_lines
from rillet.sources.files import read_csv_strings, read_json_lines
from rillet.sources.tables import read_table

CUSTOMER_COLUMNS = [
    "customer_id", "customer_fname", "customer_lname", "customer_email", "customer_password",
    "customer_street", "customer_city", "customer_state", "customer_zipcode",
]
CUSTOMER_SCHEMA = ", ".join(f"{c} STRING" for c in CUSTOMER_COLUMNS)



def pair_order() -> list[Column]:
    """Busiest first; ties by street then city in binary order, nulls first."""
    return [F.col("count").desc(), F.col("customer_street").asc_nulls_first(),
            F.col("customer_city").asc_nulls_first()]


TOP_PAIRS_SQL = """
SELECT customer_street, customer_city, count(*) AS count
FROM {view}
GROUP BY customer_street, customer_city
ORDER BY count DESC, customer_street ASC NULLS FIRST, customer_city ASC NULLS FIRST
LIMIT {n}
"""


TOP_PAIRS_SCHEMA = "rank INT, customer_street STRING, customer_city STRING, count BIGINT"


def top_address_pairs_csv(spark: SparkSession, csv_path: str, n: int = 10,
                          show: bool = True) -> DataFrame:
    """Read a customer CSV, register it for SQL and show its ``n`` busiest pairs.

    Returns ``rank, customer_street, customer_city, count``.  Texts are compared
    exactly; a null street or city is a group value of its own.
    """
    view = f"customers_{uuid.uuid4().hex[:8]}"
    read_csv_strings(spark, csv_path, CUSTOMER_SCHEMA).createOrReplaceTempView(view)
    top = spark.sql(TOP_PAIRS_SQL.format(view=view, n=int(n))).collect()
    # The few rows are computed once, then shown and returned.
    result = spark.createDataFrame([(rank, *row) for rank, row in enumerate(top, 1)], TOP_PAIRS_SCHEMA)
    if show:
        result.show(n, truncate=False)
    return result


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_csv").select(*CUSTOMER_COLUMNS)


def address_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (street, city), all pairs, busiest first (a range-partitioned sort)."""
    c = read_table(spark, folder, "customer_csv")
    return (c.groupBy("customer_street", "customer_city").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(*pair_order()))


def address_nonnull_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null streets per (street, city): a null-street group appears with 0."""
    c = read_table(spark, folder, "customer_csv")
    return (c.groupBy("customer_street", "customer_city")
            .agg(F.count("customer_street").alias("count"))
            .orderBy(*pair_order()))


def customer_json_export(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Export the customers as JSON lines into this run's folder and read them back.

    The export runs ``runs`` times into the same (own) folder: every export
    after the first replaces the previous one rather than adding to it.
    """
    out_path = new_run_dir(spark, "customer-json") + "/export"
    customers = _customers(spark, folder)
    for i in range(runs):
        write_json_lines(customers, out_path, mode="overwrite" if i else "errorifexists")
    return read_json_lines(spark, out_path, CUSTOMER_SCHEMA)


def customer_table_export(spark: SparkSession, folder: str, table: str | None = None,
                          runs: int = 2) -> DataFrame:
    """Replace a table with the customer rows (twice) and read it back: one copy."""
    run_dir = new_run_dir(spark, "customer-table")
    if table is None:
        db = f"rillet_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {db} LOCATION '{run_dir}/warehouse'")
        table = f"{db}.customers"
    customers = _customers(spark, folder)
    for _ in range(runs):
        replace_table(customers, table)
    return spark.table(table).select(*CUSTOMER_COLUMNS)


def customer_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers as header CSV into this run's folder and read them back
    with the job's CSV options."""
    out_path = new_run_dir(spark, "customer-csv") + "/csv"
    write_csv(_customers(spark, folder), out_path)
    return read_csv_strings(spark, out_path, CUSTOMER_SCHEMA)


# Reference SQL (DuckDB dialect) for the address reports; the tests compare with it.

_PAIR_ORDER_SQL = "count DESC, customer_street ASC NULLS FIRST, customer_city ASC NULLS FIRST"

ADDRESS_PAIR_COUNTS_SQL = f"""
SELECT customer_street, customer_city, count(*) AS count FROM customer_csv
GROUP BY customer_street, customer_city ORDER BY {_PAIR_ORDER_SQL}
"""

ADDRESS_NONNULL_COUNTS_SQL = f"""
SELECT customer_street, customer_city, count(customer_street) AS count FROM customer_csv
GROUP BY customer_street, customer_city ORDER BY {_PAIR_ORDER_SQL}
"""

TOP_ADDRESS_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PAIR_ORDER_SQL}) AS INTEGER) AS rank,
       customer_street, customer_city, count
FROM ({ADDRESS_PAIR_COUNTS_SQL}) ORDER BY rank LIMIT 10
"""

CUSTOMER_ROWS_SQL = "SELECT " + ", ".join(CUSTOMER_COLUMNS) + " FROM customer_csv"

CUSTOMER_CSV_ROUNDTRIP_SQL = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in CUSTOMER_COLUMNS)
                              + " FROM customer_csv")
