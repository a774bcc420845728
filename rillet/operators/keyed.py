"""Bulk maintenance of a keyed table (plain keys and hash keys).

The table has one row per ``(kv_key, field)``: ``field`` is null for a plain
key and set for each field of a hash key; ``seq`` is the version of the last
write and ``expires_at`` the key's expiry (null: never).  Commands arrive as a
table ``seq, command, kv_key, field, value, ttl_seconds, issued_at`` where
``seq`` is the issue order.  Each operator applies a whole batch of commands
with joins and aggregations instead of one store call per key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.lifetimes import NEVER, present_lives, with_reached_time
from rillet.session import materialize

TABLE_COLUMNS = ["kv_key", "field", "value", "seq"]
# APPEND values are concatenated in chunks of 2^20 consecutive sequence numbers
# first, so no single group collects every append of a hot key at once.
APPEND_CHUNK_SHIFT = 20


def commands_named(commands: DataFrame, *names: str) -> DataFrame:
    """Commands whose name (compared without regard to case) is one of ``names``."""
    return commands.where(F.upper(F.col("command")).isin(*names))


def upsert(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """SET, SETEX and HSET in bulk: the largest ``seq`` per ``(kv_key, field)`` wins."""
    writes = commands_named(commands, "SET", "SETEX", "HSET").select(
        "kv_key",
        F.when(F.upper("command") == "HSET", F.col("field")).alias("field"),
        "value", "seq")
    return (entries.select(*TABLE_COLUMNS).unionByName(writes)
            .groupBy("kv_key", "field")
            .agg(F.max_by(F.struct("value", "seq"), "seq").alias("w"))
            .select("kv_key", "field", "w.value", "w.seq"))


def insert_absent(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """SETNX in bulk: keys absent from the table get their first SETNX value."""
    keys = entries.select("kv_key")
    first = (commands_named(commands, "SETNX").join(keys, "kv_key", "left_anti")
             .groupBy("kv_key").agg(F.min_by(F.struct("value", "seq"), "seq").alias("w"))
             .select("kv_key", F.lit(None).cast("string").alias("field"), "w.value", "w.seq"))
    return entries.select(*TABLE_COLUMNS).unionByName(first)


def lookup(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """GET and HGET in bulk: ``seq, kv_key, field, value`` with null on a miss."""
    gets = commands_named(commands, "GET", "HGET").select(
        "seq", "kv_key", F.when(F.upper("command") == "HGET", F.col("field")).alias("field"))
    e = entries.select(F.col("kv_key").alias("_k"), F.col("field").alias("_f"), "value")
    cond = (F.col("kv_key") == F.col("_k")) & F.col("field").eqNullSafe(F.col("_f"))
    return gets.join(e, cond, "left").select("seq", "kv_key", "field", "value")


def exists(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """EXISTS in bulk: the probes whose key has any row."""
    return (commands_named(commands, "EXISTS").select("seq", "kv_key")
            .join(entries.select("kv_key"), "kv_key", "left_semi")
            .select("seq", "kv_key"))


def delete(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """DEL in bulk: every row of a deleted key goes, hash fields included."""
    return entries.join(commands_named(commands, "DEL").select("kv_key"), "kv_key", "left_anti")


def _ordered_concat(pairs: Column) -> Column:
    """Concatenate the ``v`` of an array of ``struct(k, v)`` in ``k`` order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["v"]), "")


def _concat_in_order(appends: DataFrame) -> DataFrame:
    """``kv_key, appended, last_seq``: each key's ``value``s concatenated in ``seq`` order.

    Values are first concatenated per key and chunk of 2^20 sequence numbers,
    then the chunks per key, so no single group collects every append of a
    hot key at once.
    """
    apps = appends.select("kv_key", "seq", F.coalesce("value", F.lit("")).alias("value"))
    pieces = (apps.groupBy("kv_key", F.shiftright("seq", APPEND_CHUNK_SHIFT).alias("chunk"))
              .agg(_ordered_concat(F.collect_list(F.struct(F.col("seq").alias("k"), F.col("value").alias("v"))))
                   .alias("piece"), F.max("seq").alias("last_seq")))
    return (pieces.groupBy("kv_key")
            .agg(_ordered_concat(F.collect_list(F.struct(F.col("chunk").alias("k"), F.col("piece").alias("v"))))
                 .alias("appended"), F.max("last_seq").alias("last_seq")))


def append(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """APPEND in bulk, in ``seq`` order; absent keys start from the empty string.

    Hash keys are left alone.  Appends are concatenated per key and chunk of
    sequence numbers first and the chunks per key afterwards.
    """
    apps = commands_named(commands, "APPEND").select("kv_key", "seq", "value")
    appended = _concat_in_order(apps)
    plain = entries.where(F.col("field").isNull()).select("kv_key", F.col("value").alias("old"))
    hash_only = (entries.groupBy("kv_key")
                 .agg(F.bool_and(F.col("field").isNotNull()).alias("hash_only"))
                 .where("hash_only").select("kv_key"))
    updated = (appended.join(hash_only, "kv_key", "left_anti")
               .join(plain, "kv_key", "left")
               .select("kv_key", F.lit(None).cast("string").alias("field"),
                       F.concat(F.coalesce("old", F.lit("")), F.col("appended")).alias("value"),
                       F.col("last_seq").alias("seq")))
    untouched_plain = (entries.where(F.col("field").isNull()).select(*TABLE_COLUMNS)
                       .join(updated.select("kv_key"), "kv_key", "left_anti"))
    hashes = entries.where(F.col("field").isNotNull()).select(*TABLE_COLUMNS)
    return hashes.unionByName(untouched_plain).unionByName(updated)


def field_maps(table: DataFrame) -> DataFrame:
    """``kv_key, fields``: the field-to-value map of every hash key."""
    return (table.where(F.col("field").isNotNull()).groupBy("kv_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields")))


def hash_reads(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """HGETALL in bulk: ``seq, kv_key, fields`` (an empty map for keys without fields)."""
    reads = commands_named(commands, "HGETALL").select("seq", "kv_key")
    wanted = entries.join(reads.select("kv_key"), "kv_key", "left_semi")
    maps = field_maps(wanted)
    return (reads.join(maps, "kv_key", "left")
            .select("seq", "kv_key",
                    F.coalesce("fields", F.create_map().cast("map<string,string>")).alias("fields")))


# ---------------------------------------------------------------------------
# Ordered replay with expiry: which commands a key's present life consists of
# comes from ``rillet.operators.lifetimes``, its values from aggregates.

_WRITES = ("SET", "SETNX", "SETEX", "APPEND", "DEL", "EXPIRE", "HSET")
_RESETS = ("SET", "SETEX", "DEL")


def _live_commands(commands: DataFrame) -> DataFrame:
    """Writes from each key's last SET, SETEX or DEL on, with ``reached_us`` and their deadlines.

    ``has_reset`` tells whether there is such a command, which then comes first.
    """
    log = with_reached_time(commands).withColumn("command", F.upper("command")).where(F.col("command").isin(*_WRITES))
    resets = (log.where(F.col("command").isin(*_RESETS)).groupBy("kv_key").agg(F.max("seq").alias("reset_seq")))
    live = (log.join(resets, "kv_key", "left")
            .where(F.col("reset_seq").isNull() | (F.col("seq") >= F.col("reset_seq"))))
    expires = F.unix_micros("issued_at") + F.col("ttl_seconds") * 1_000_000
    return live.select("kv_key", "field", "value", "seq", F.col("seq").alias("place"), "command", "reached_us",
                       F.coalesce(F.when(F.col("command").isin("SETEX", "EXPIRE"), expires), F.lit(NEVER)).alias("expires_us"),
                       F.col("reset_seq").isNotNull().alias("has_reset"))


def _as_commands(entries: DataFrame) -> DataFrame:
    """Table rows as HSETs before all commands; a plain row is one without a field, after the fields."""
    return entries.select("kv_key", "field", "value", "seq",
                          F.when(F.col("field").isNull(), F.lit(-1)).otherwise(F.lit(-2)).cast("long").alias("place"),
                          F.lit("HSET").alias("command"), F.lit(-NEVER).alias("reached_us"))


def _final_rows(rows: DataFrame) -> DataFrame:
    """``kv_key, field, value, seq, expires_at`` that the writes of each key's present life leave.

    The first write makes the key plain or, if it sets a field, a hash.  A hash takes the
    latest value per field until an HSET without a field adds a plain row.  From its first
    plain row on, a key takes no more fields, and every APPEND adds to that row.  SETNX
    only counts as a first write.  All steps are partial aggregates, so a key that
    receives a third of all commands is combined map-side like any other.
    """
    sets_field = (F.col("command") == "HSET") & F.col("field").isNotNull()
    adds_plain = (F.col("command") == "HSET") & F.col("field").isNull()
    first = rows.groupBy("kv_key").agg(
        F.min("place").alias("first"), F.min_by(sets_field, "place").alias("hash"),
        F.min(F.when(adds_plain, F.col("place"))).alias("added"))
    first = first.select("kv_key", F.when(F.col("hash"), F.col("added")).otherwise(F.col("first")).alias("base"))
    is_base, appended = F.col("place") == F.col("base"), (F.col("command") == "APPEND") & (F.col("place") > F.col("base"))
    before_base = sets_field & (F.col("base").isNull() | (F.col("place") < F.col("base")))
    kept = (rows.join(first, "kv_key").where(is_base | appended | before_base)
            .withColumn("plain", ~before_base).withColumn("field", F.when(~F.col("plain"), F.col("field"))))
    text = F.when(F.col("plain"), F.struct(F.col("place").alias("k"), F.coalesce("value", F.lit("")).alias("v")))
    # Plain values are joined per chunk of sequence numbers first, so no group collects all of a hot key.
    pieces = (kept.groupBy("kv_key", "field", "plain", F.shiftright("place", APPEND_CHUNK_SHIFT).alias("chunk"))
              .agg(_ordered_concat(F.collect_list(text)).alias("piece"), F.max("place").alias("last"),
                   F.max_by(F.struct("value", "seq"), "place").alias("w"), F.count("*").alias("n"),
                   F.max("expires_us").alias("expires_us"),
                   F.bool_or(is_base & (F.col("command") != "APPEND") & F.col("value").isNull()).alias("null_base")))
    piece = F.when(F.col("plain"), F.struct(F.col("chunk").alias("k"), F.col("piece").alias("v")))
    whole = (pieces.groupBy("kv_key", "field", "plain")
             .agg(_ordered_concat(F.collect_list(piece)).alias("text"), F.max_by("w", "last").alias("w"),
                  F.max("expires_us").alias("expires_us"),
                  (F.bool_or("null_base") & (F.sum("n") == 1)).alias("is_null")))
    value = F.when(~F.col("plain"), F.col("w.value")).when(~F.col("is_null"), F.col("text"))
    return whole.select("kv_key", "field", value.alias("value"), "w.seq", F.timestamp_micros("expires_us").alias("expires_at"))


def replay(entries: DataFrame, commands: DataFrame, until: datetime | None = None) -> DataFrame:
    """Apply the whole command log in ``seq`` order and return the final table.

    Before each command, every key whose expiry is at or before its issue time is dropped,
    also where issue times run backwards; after the last one, those expired at its issue
    time (or at ``until``).  A lifetime that is null never ends.  ``seq`` is not negative.

    SET, SETEX and DEL replace a key's whole state, so only a key's last such command
    and what follows it matter; reads change nothing.  This remainder is written once.
    Keys with lifetimes are cut down to their present life first (see ``lifetimes``), and
    all values then come from partial aggregates, so that a hot key never lands in one task.
    """
    end = commands.agg(F.max(F.unix_micros("issued_at")).alias("reached"),
                       F.max_by(F.unix_micros("issued_at"), "seq").alias("last")).first()
    if end.reached is None and until is None:
        return entries.select(*TABLE_COLUMNS, "expires_at")
    until_us = end.last if until is None else int(until.timestamp() * 1_000_000)
    live = materialize(_live_commands(commands), "live-commands")
    keys = live.groupBy("kv_key").agg(F.bool_or("has_reset").alias("has_reset"))
    alive_at_end = F.col("expires_at").isNull() | (F.unix_micros("expires_at") > max(end.reached or until_us, until_us))
    untouched = entries.join(keys, "kv_key", "left_anti").where(alive_at_end).select(*TABLE_COLUMNS, "expires_at")
    started = entries.join(keys.where(~F.col("has_reset")).select("kv_key"), "kv_key", "left_semi")
    lives = present_lives(started, live, commands, until_us, end.reached or until_us)
    rows = (live.where(~F.col("command").isin("EXPIRE", "DEL")).select(*_as_commands(entries).columns)
            .unionByName(_as_commands(started)).join(lives, "kv_key", "left")
            .where(F.col("alive").isNull() | F.col("alive") & (
                (F.col("reached_us") >= F.col("from_us")) | (F.col("place") >= F.col("from_seq")))))
    return untouched.unionByName(_final_rows(rows))


def expire_as_of(entries: DataFrame, commands: DataFrame, as_of: str) -> DataFrame:
    """Apply SETEX and EXPIRE issued up to ``as_of`` and keep the rows alive at ``as_of``.

    SETEX replaces the whole key by one plain row; EXPIRE sets the expiry of an existing key.
    """
    until = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    return replay(entries, commands_named(commands, "SETEX", "EXPIRE").where(F.col("issued_at") <= F.lit(until)), until)
