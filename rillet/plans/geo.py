"""Access-log geolocation: hits per area, per client and per address.

Rule lines and JSON access-log lines are parsed and checked, accepted hits are
joined to the rule ranges (see ``rillet.operators.ranges``) and counted.
Rejected log lines never count toward any area, the unknown one included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.barrier import once
from rillet.functions.ipv4 import number_to_dotted, with_ip_number
from rillet.functions.jsonlog import with_clientip
from rillet.functions.urls import query_value
from rillet.operators.ranges import (DEFAULT_BROADCAST_ROWS, UNKNOWN_AREA, RangeIndex, area_label, compact_rules,
                                     load_rules, require_valid, validate_rules)
from rillet.operators.ranking import top_n, top_n_per
from rillet.session import materialize, new_run_dir
from rillet.sinks.files import append_table, replace_table, write_jdbc
from rillet.sources.tables import read_table

# Nominal entries (log2) of the theta sketches that estimate distinct clients:
# exact up to 16,384 distinct addresses, about 0.8% relative error beyond.
CLIENT_SKETCH_LG_K = 14
# The time member of a log line: date, time and offset from UTC.
FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


def parse_log_lines(log: DataFrame) -> DataFrame:
    """``log_file, line_no, clientip, ip_num, reason`` for every log row.

    Reasons: ``bad_json`` (not one JSON object), ``no_clientip`` (missing or
    null), ``bad_address`` (not a dotted IPv4 address); null when accepted.
    The JSON parse and the address split each run once per line (see
    ``with_clientip`` and ``with_ip_number``).
    """
    j = with_clientip(log.select("log_file", "line_no", "line"), "line").drop("line")
    ip = with_ip_number(j, "clientip", "ip")
    reason = (F.when(~F.col("is_object"), F.lit("bad_json"))
              .when(F.col("clientip").isNull(), F.lit("no_clientip"))
              .when(F.col("ip").isNull(), F.lit("bad_address")))
    return ip.select("log_file", "line_no", "clientip",
                     F.when(reason.isNull(), F.col("ip")).alias("ip_num"),
                     reason.alias("reason"))


def _rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_rule_lines").select("line_no", "line")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_log_lines(read_table(spark, folder, "access_log"))
    return parsed.where(F.col("reason").isNull()).drop("reason")


# Session setting that overrides how many bucketed rule rows may be broadcast.
BROADCAST_ROWS_CONF = "rillet.range.broadcastRows"


def _index(spark: SparkSession, folder: str) -> RangeIndex:
    """The range index of the folder's rules, which every job validates first."""
    limit = int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    return RangeIndex(require_valid(_rule_lines(spark, folder)), broadcast_rows=limit)


def load_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rules (line number, first and last address, province, city) from the rule lines."""
    return load_rules(_rule_lines(spark, folder))


def validate_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule line that breaks the range-table rules, with its reason; empty when valid."""
    return validate_rules(_rule_lines(spark, folder))


def compact_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rules with touching ranges of the same place joined: a smaller table with the same lookups."""
    return compact_rules(require_valid(_rule_lines(spark, folder)))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-log row judged: client address, its number, or the reason for rejecting it."""
    return parse_log_lines(read_table(spark, folder, "access_log"))


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per reason (reasons without rejects are absent)."""
    return (parse_access_log(spark, folder).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


def ip_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct client address text of the log with its number and validity."""
    texts = (with_clientip(read_table(spark, folder, "access_log").select("line"), "line")
             .where(F.col("clientip").isNotNull()).select("clientip").distinct())
    ip = with_ip_number(texts, "clientip", "ip_num")
    return ip.select("clientip", "ip_num", F.col("ip_num").isNotNull().alias("valid"))


def geolocate_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted hit with the province, city and area of its rule."""
    located = _index(spark, folder).lookup(_accepted(spark, folder))
    return located.select(
        "log_file", "line_no", "clientip", "ip_num", "province", "city",
        area_label(F.col("province"), F.col("city"), F.col("matched")).alias("area"),
        "matched")


def _area_rows(index: RangeIndex, accepted: DataFrame) -> DataFrame:
    """``area, ip_num, hits`` rows ready to aggregate per area.

    With a broadcast rule side every hit is labelled map-side and aggregated
    straight by area (one small shuffle of partial counts).  Otherwise hits
    are first counted per address and only distinct addresses are joined.
    """
    area = area_label(F.col("province"), F.col("city"), F.col("matched")).alias("area")
    if index.broadcast:
        return index.lookup(accepted.select("ip_num")).select(area, "ip_num", F.lit(1).alias("hits"))
    return index.label_counts(accepted.select("ip_num")).select(area, "ip_num", "hits")


def count_areas(index: RangeIndex, accepted: DataFrame) -> DataFrame:
    """``area, num`` over accepted hits; the unknown area included."""
    return (_area_rows(index, accepted).groupBy("area")
            .agg(F.sum("hits").cast("bigint").alias("num")))


def area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted hits per area label, the unknown area included."""
    return count_areas(_index(spark, folder), _accepted(spark, folder))


def area_counts_known(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per area for areas a rule covers (the unknown area left out)."""
    return area_counts(spark, folder).where(F.col("area") != F.lit(UNKNOWN_AREA))


def top_known_areas(spark: SparkSession, folder: str, n: int = 10, start: int = 0) -> DataFrame:
    """Known areas by hits, ``n`` of them after the first ``start`` (ranks continue)."""
    known = area_counts_known(spark, folder)
    return top_n(known, n, [F.col("num").desc(), F.col("area").asc()], start=start).select("rank", "area", "num")


def geolocate_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Province and city (or not found) for every distinct accepted client address."""
    addresses = _accepted(spark, folder).select("ip_num").distinct()
    located = _index(spark, folder).lookup(addresses)
    return located.select("ip_num", number_to_dotted("ip_num").alias("dotted"),
                          "province", "city", "matched")


def client_hits_top(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest client addresses; only those ``n`` are looked up."""
    per_ip = _accepted(spark, folder).groupBy("ip_num").agg(F.count(F.lit(1)).alias("hits"))
    best = top_n(per_ip, n, [F.col("hits").desc(), F.col("ip_num").asc()])
    located = _index(spark, folder).lookup(best)
    return located.select(
        "rank", "ip_num", number_to_dotted("ip_num").alias("dotted"),
        area_label(F.col("province"), F.col("city"), F.col("matched")).alias("area"),
        "hits")


def area_visits(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Visits and clients per area, so that a few busy clients don't pass for a region's traffic.

    A visit begins with a client's first hit and with each one more than ``minutes`` after the
    hit before it, by the request's own time.  Hits without a full time with offset don't count.
    Hits within the same ``minutes`` of the clock always belong together, so only the first and
    last of each such stretch matter: a client has few of them, however many hits it sends.
    """
    log = with_clientip(read_table(spark, folder, "access_log").select("line"), "line", extra=("time",)).drop("line")
    hits = with_ip_number(log, "clientip", "ip_num").where(
        F.col("is_object") & F.col("ip_num").isNotNull() & F.col("time").rlike(FULL_TIME))
    pause = minutes * 60_000_000
    hits = hits.select("ip_num", F.unix_micros(F.try_to_timestamp("time")).alias("us")).where("us is not null")
    stretches = (hits.groupBy("ip_num", F.floor(F.col("us") / pause).alias("stretch"))
                 .agg(F.min("us").alias("first"), F.max("us").alias("last")))
    before = F.lag("last").over(Window.partitionBy("ip_num").orderBy("stretch"))
    begins = F.coalesce(F.col("first") - before > pause, F.lit(True)).cast("long")
    clients = stretches.select("ip_num", begins.alias("begins")).groupBy("ip_num").agg(F.sum("begins").alias("visits"))
    area = area_label(F.col("province"), F.col("city"), F.col("matched"))
    return (_index(spark, folder).lookup(clients).groupBy(area.alias("area"))
            .agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("clients")))


def area_search_terms(spark: SparkSession, folder: str, n: int = 10, page: str = "/search?") -> DataFrame:
    """The ``n`` search terms of each area that most clients use, so that one busy crawler doesn't decide.

    A term is the ``q`` parameter of a hit on ``page``, decoded and compared exactly; hits with
    none, an empty or a malformed one don't count.  Log lines delivered twice count once.
    Searches are counted per term and client first, so only those pairs are looked up.
    """
    log = read_table(spark, folder, "access_log").select("log_file", "line_no", "line")
    hits = with_ip_number(with_clientip(log, extra=("path",)), "clientip", "ip_num").where(
        F.col("is_object") & F.col("ip_num").isNotNull() & F.col("path").startswith(page))
    term = query_value(F.substring(F.col("path"), F.lit(len(page) + 1), F.length("path")), "q")
    searches = (hits.select("log_file", "line_no", "ip_num", once(F.struct(term.alias("term")))).where("term <> ''")
                .dropDuplicates(["log_file", "line_no"]))
    clients = searches.groupBy("term", "ip_num").agg(F.count(F.lit(1)).alias("searches"))
    area = area_label(F.col("province"), F.col("city"), F.col("matched")).alias("area")
    terms = (_index(spark, folder).lookup(clients).groupBy(area, "term")
             .agg(F.count(F.lit(1)).alias("clients"), F.sum("searches").alias("searches")))
    return top_n_per(terms, ["area"], n, [F.desc("clients"), F.asc("term")]).select(
        "area", "rank", "term", "clients", "searches")


def unmatched_client_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted client addresses no rule covers, with their hits: gaps in the range table."""
    index, hits = _index(spark, folder), _accepted(spark, folder).select("ip_num")
    located = index.lookup(hits).withColumn("hits", F.lit(1)) if index.broadcast else index.label_counts(hits)
    return (located.where(~F.col("matched")).groupBy("ip_num").agg(F.sum("hits").cast("bigint").alias("hits"))
            .select("ip_num", number_to_dotted("ip_num").alias("dotted"), "hits"))


def approx_distinct_clients_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses per area, estimated with mergeable theta sketches.

    Each task keeps one bounded sketch per area, so an area that receives a
    third of all traffic costs no more memory than a small one.
    """
    rows = _area_rows(_index(spark, folder), _accepted(spark, folder))
    return (rows.groupBy("area")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("ip_num", CLIENT_SKETCH_LG_K))
                  .cast("double").alias("clients"),
                 F.sum("hits").cast("bigint").alias("hits")))


def _with_ids(counts: DataFrame, first_id: int) -> DataFrame:
    """Number the (few, one per area) result rows from ``first_id``."""
    order = Window.orderBy(F.col("num").desc(), F.col("area"))
    return counts.select((F.row_number().over(order) + F.lit(first_id - 1)).cast("int").alias("id"),
                         "area", "num")


def run_area_job(spark: SparkSession, folder: str, table: str, mode: str = "overwrite",
                 quarantine_path: str | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
                 database_assigns_ids: bool = False, on_error: str = "quarantine") -> DataFrame:
    """Rule check, log parse with quarantine, lookup, count and result-table write.

    The rules are validated before anything is written.  Parsed log rows are
    written once to the shared scratch folder (only the narrow parsed columns),
    so that the quarantine write and the count share one JSON parse.  ``mode`` is ``overwrite``
    (replace the table) or ``append`` (add this run's rows, ids continuing
    after the largest id present).  With ``jdbc_url`` the table is a database
    table written through Spark's JDBC writer, else a managed catalog table.
    Rejected lines go to ``quarantine_path``, a new folder (by default one
    under this run's scratch folder).  With ``database_assigns_ids`` the
    ``id`` column is left out of JDBC writes so that the database's own
    auto-increment column fills it.  ``on_error='fail'`` makes any rejected
    log line fail the job before anything is written, instead of
    quarantining it.
    """
    index = _index(spark, folder)
    run_dir = new_run_dir(spark, "area-job")
    quarantine_path = quarantine_path or f"{run_dir}/quarantine"
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = materialize(parse_log_lines(read_table(spark, folder, "access_log")), "parsed-log")
    rejected = parsed.where(F.col("reason").isNotNull())
    if on_error == "fail":
        first = rejected.select("log_file", "line_no", "reason").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"rejected log line {r.log_file}:{r.line_no} ({r.reason})")
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    counts = count_areas(index, parsed.where(F.col("reason").isNull()))
    first_id = 1
    if mode == "append" and not database_assigns_ids:
        existing = (spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {}) if jdbc_url
                    else (spark.table(table) if spark.catalog.tableExists(table) else None))
        if existing is not None:
            first_id = (existing.agg(F.max("id")).first()[0] or 0) + 1
    result = _with_ids(counts, first_id)
    if jdbc_url:
        rows = result.drop("id") if database_assigns_ids else result
        write_jdbc(rows, jdbc_url, table, mode, jdbc_properties)
    elif mode == "append":
        append_table(result, table)
    else:
        replace_table(result, table)
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
    return spark.table(table)


def _fresh_database(spark: SparkSession, run_dir: str) -> str:
    name = f"rillet_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir}/warehouse'")
    return name


def area_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The area job end to end, replacing ``area_sum`` in a fresh database."""
    run_dir = new_run_dir(spark, "area-hits-job")
    table = f"{_fresh_database(spark, run_dir)}.area_sum"
    return run_area_job(spark, folder, table, "overwrite")


def area_sum_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two appending runs into an initially empty ``area_sum``: every area twice."""
    run_dir = new_run_dir(spark, "area-sum-append")
    table = f"{_fresh_database(spark, run_dir)}.area_sum"
    for _ in range(2):
        out = run_area_job(spark, folder, table, "append")
    return out


def _server() -> Column:
    """The server part of a log file path (``web001/access-...log`` gives ``web001``)."""
    return F.substring_index(F.col("log_file"), "/", 1)


def area_hits_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted hits per web server and area, to see how each server's traffic spreads.

    Servers come from the folder part of the log file path.  The lookup runs
    map-side when the rules are broadcast; counts are partial aggregates.
    """
    accepted = _accepted(spark, folder).select(_server().alias("server"), "ip_num")
    index = _index(spark, folder)
    area = area_label(F.col("province"), F.col("city"), F.col("matched"))
    return (index.lookup(accepted).groupBy("server", area.alias("area"))
            .agg(F.count(F.lit(1)).alias("hits")))


def rejects_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log lines per web server and reason, to find the writers of bad lines."""
    parsed = parse_access_log(spark, folder).where(F.col("reason").isNotNull())
    return parsed.groupBy(_server().alias("server"), "reason").agg(F.count(F.lit(1)).alias("lines"))


def area_hits_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted hits per area and hour of the request's own ``time`` field.

    The hour comes from the JSON ``time`` member (ISO 8601 with an offset),
    not from the log file's name, so lines written late still count in the
    hour they were served; a missing or unreadable time gives a null hour.
    """
    log = read_table(spark, folder, "access_log").select("line")
    j = with_clientip(log, "line", extra=("time",)).drop("line")
    ip = with_ip_number(j, "clientip", "ip_num").where(F.col("is_object") & F.col("ip_num").isNotNull())
    hits = ip.select("ip_num", F.date_trunc("hour", F.try_to_timestamp(F.col("time"))).alias("hour"))
    index = _index(spark, folder)
    area = area_label(F.col("province"), F.col("city"), F.col("matched"))
    return (index.lookup(hits).groupBy(area.alias("area"), "hour")
            .agg(F.count(F.lit(1)).alias("hits")))


def late_log_lines(spark: SparkSession, folder: str, min_lag_seconds: int = 3600) -> DataFrame:
    """Per server: lines whose request time lies at least ``min_lag_seconds`` before the
    start of the hour in their log file's name, and the largest such lag.

    Log files are named ``<server>/access-YYYYMMDDHH.log`` after the hour they
    were written; a line served earlier than that was written late.  The
    largest lag is the lateness a streaming count keyed on request time must
    tolerate.  Lines without a readable time or file hour are left out.
    """
    log = read_table(spark, folder, "access_log").select("log_file", "line")
    j = with_clientip(log, "line", extra=("time",)).drop("line")
    hour = F.regexp_extract("log_file", "access-([0-9]{10})\\.log$", 1)
    file_hour = F.try_to_timestamp(F.concat(hour, F.lit("+0000")), F.lit("yyyyMMddHHxx"))  # named in UTC
    lag = F.unix_seconds(file_hour) - F.unix_seconds(F.try_to_timestamp(F.col("time")))
    lagged = j.select(_server().alias("server"), lag.alias("lag")).where(F.col("lag") >= min_lag_seconds)
    return lagged.groupBy("server").agg(F.count(F.lit(1)).alias("late_lines"),
                                        F.max("lag").alias("max_lag_seconds"))


def status_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted hits per area and HTTP status class (``2xx`` ... ``5xx``), to spot failing regions.

    The class comes from the JSON ``status`` member; anything that is not a
    three-digit status gives the class ``other``.
    """
    log = read_table(spark, folder, "access_log").select("line")
    j = with_clientip(log, "line", extra=("status",)).drop("line")
    ip = with_ip_number(j, "clientip", "ip_num").where(F.col("is_object") & F.col("ip_num").isNotNull())
    status_class = (F.when(F.col("status").rlike("^[1-5][0-9][0-9]\\z"), F.concat(F.substring("status", 1, 1), F.lit("xx")))
                    .otherwise(F.lit("other")))
    hits = ip.select("ip_num", status_class.alias("status_class"))
    area = area_label(F.col("province"), F.col("city"), F.col("matched"))
    return (_index(spark, folder).lookup(hits).groupBy(area.alias("area"), "status_class")
            .agg(F.count(F.lit(1)).alias("hits")))
