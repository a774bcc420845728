"""Decide which captured pages were on a URL list when they were fetched.

A list changes over time: dated entries add or remove a domain. They become validity
intervals, and an as-of join evaluates every capture against the entries active at its
fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16  # a host with very many captures is split this many ways


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; null if there is none."""
    host = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, valid_from, valid_to)`` of dated ``add`` and ``remove`` entries.

    ``entries`` has ``list_name, domain, action, dated``. An entry holds until the
    next one of its list and domain; of entries with the same date, ``remove`` wins.
    Entries with a null in any of these columns are left out.
    """
    known = entries.select("list_name", F.lower("domain").alias("domain"), "action", "dated").dropna()
    daily = known.groupBy("list_name", "domain", "dated").agg(F.max("action").alias("action"))
    following = Window.partitionBy("list_name", "domain").orderBy("dated")
    return (daily.withColumn("valid_to", F.lead("dated").over(following))
            .where("action = 'add'").withColumnRenamed("dated", "valid_from").drop("action"))


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                    url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Active list entries of each capture: ``(id, url, time, list_name, domain, valid_from)``.

    An entry covers its domain and all below it, from its date up to the next change,
    end excluded. A capture without a host or fetch time matches nothing.
    """
    hosts = (captures.select(id_col, url_col, time_col)
             .withColumn("domain", F.explode(parent_domains(url_host(F.col(url_col)))))
             .withColumn("_salt", F.pmod(F.xxhash64(id_col, url_col), F.lit(SALTS))))
    active = validity_intervals(entries).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    at = hosts[time_col]
    return (hosts.join(active, ["domain", "_salt"])
            .where((at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
            .select(id_col, url_col, time_col, "list_name", "domain", "valid_from"))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with the sorted ``lists`` that named them when fetched; empty if none did."""
    found = (listed_captures(captures, entries, id_col, url_col, time_col)
             .groupBy(id_col, url_col, time_col).agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    left, right = captures.alias("capture"), found.alias("found")
    same = [F.col(f"capture.{c}").eqNullSafe(F.col(f"found.{c}")) for c in (id_col, url_col, time_col)]
    return (left.join(right, same[0] & same[1] & same[2], "left")
            .select("capture.*", F.coalesce("found.lists", F.array().cast("array<string>")).alias("lists")))
