"""Remove passages that an earlier document already holds, byte for byte.

The passages come from a suffix order over a difference cover: sampled positions such
that two equal strings of ``WINDOW`` bytes always hold sampled positions at the same
offset. Sampled suffixes are named by their first bytes and, where those repeat, by
their surroundings; the first document of each name is an aggregate. Only where a
name is new but its first bytes are not are the strings around the sample compared,
in runs that halve or more from step to step.

The cover is chosen by content (smallest hash of 16 bytes in each window), not by
position, so one sorted pass takes the place of recursion over all suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches
from rillet.llm.hashing import SLICE, prefix_sums, substring_hashes
from rillet.session import materialize

WINDOW, SEED = 50, 16
REACH = WINDOW - SEED  # a window that holds a sample starts at most this far before it
INDEX = np.uint64((1 << 22) - 1)  # low bits that hold the place in a slice while seeds are compared
SAMPLES = 1 << 15  # sent to Spark together, or those of one longer text
RUNS = (18, 6)  # windows compared together, before each is by itself


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def sample_suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each sample's name (48 bits), name of its surroundings (40 bits) and place.

    A sample stands for the consecutive windows whose least seed it is, the leftmost of
    equals; its surroundings are these windows together. The place holds the start of
    the first one, the sample's distance from there and the number of further windows.
    """
    found = []
    for base in range(0, len(text) - WINDOW + 1, SLICE):
        low = max(0, base - 2 * WINDOW)
        data = np.frombuffer(text, np.uint8, min(len(text), base + SLICE + 2 * WINDOW) - low, low)
        sums = prefix_sums(data)
        start = np.arange(len(data) - SEED + 1)
        seeds = substring_hashes(sums, slice(len(start)), slice(SEED, None))
        least = _sliding_least(seeds & ~INDEX | start.astype(np.uint64), REACH + 1)
        edges = np.flatnonzero(np.diff(least)) + 1
        first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(least)]]) - 1
        own = (first + low >= base) & (first + low < base + SLICE)
        first, last = first[own], last[own]
        at = (least[first] & INDEX).astype(np.int64)
        found.append((seeds[at] >> np.uint64(16), substring_hashes(sums, first, last + WINDOW) >> np.uint64(24),
                      (first + low << 12) + (at - first << 6) + last - first))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def together(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["seed", "around", "doc_id", "place"])

    found, count = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            seed, around, place = sample_suffixes(text.as_py())
            found.append((seed.view(np.int64), around.view(np.int64), np.full(len(seed), doc_id, np.int64), place))
            count += len(seed)
            if count >= SAMPLES:
                yield together(found)
                found, count = [], 0
    if found:
        yield together(found)


def _first_docs(rows: DataFrame, *keys: str) -> DataFrame:
    """The smallest document (``first``) of every key that several documents have."""
    found = rows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return materialize(found.drop("last"), "first-docs")


def _part(text: str, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _narrow(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` cut into at most ``size`` windows each, with the name of the bytes these share.

    A node is a run of windows around one sample: ``near`` holds their bytes, ``start``
    is where they begin and ``lead`` the sample's distance from there. The cuts keep to
    fixed distances from the sample, so a window has the same name in every document.
    """
    lead, further, size_ = F.col("lead"), F.length("near") - WINDOW, F.lit(size)
    lowest = F.greatest(lead - further, F.lit(0))
    core = lead - F.col("g") * size
    first, last = F.greatest(core - size + 1, F.lit(0)), F.least(core, further)
    return (nodes.select("*", F.explode(F.sequence(F.floor(lowest / size_).cast("int"), F.floor(lead / size_).cast("int"))).alias("g"))
            .select("doc_id", (F.col("start") + first).alias("start"), (lead - first).alias("lead"),
                    _part("near", first, last + WINDOW).alias("near"),
                    F.xxhash64(_part("near", core, core - size + 1 + WINDOW)).alias("name")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: bytes in strings of ``WINDOW`` that start in a smaller document.

    ``texts`` has ``doc_id`` and ``text`` (binary), neither null. Spans may overlap.
    Documents that share a string never have to meet in one task: the smallest one is
    an aggregate, joined back.
    """
    samples = texts.mapInArrow(_sample, "seed long, around long, doc_id long, place long")
    samples = materialize(samples.join(_first_docs(samples, "seed").select("seed"), "seed"), "samples", "zstd")
    place = F.col("place")
    named = materialize(
        samples.join(_first_docs(samples, "seed", "around"), ["seed", "around"], "left")
        .select("doc_id", F.shiftright(place, 12).alias("start"), F.shiftright(place, 6).bitwiseAND(63).cast("int").alias("lead"),
                (place.bitwiseAND(63) + WINDOW).cast("int").alias("length"),
                F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("known")), "named", "zstd")
    known = named.where("known").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))

    # The other samples' windows are compared in ever smaller runs, going on only where
    # several documents hold the bytes that all windows of a run share.
    nodes = materialize(named.where("not known").join(texts, "doc_id")
                        .select("doc_id", "start", "lead", _part("text", F.col("start"), F.col("start") + F.col("length")).alias("near")),
                        "surroundings", "zstd")
    for size in RUNS:
        runs = _narrow(nodes, size)
        nodes = materialize(runs.join(_first_docs(runs, "name").select("name"), "name").drop("name"), "candidates", "zstd")
    strings = _narrow(nodes, 1).select("doc_id", "start", "name")
    repeated = strings.join(_first_docs(strings, "name"), "name").where("first < doc_id")
    return known.union(materialize(repeated.select("doc_id", "start", (F.col("start") + WINDOW).alias("end")), "repeated"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (maximal byte ranges).

    A byte goes if a 50-byte string that covers it also starts in a document with a
    smaller id; all strings are judged on the input. A null text is an empty one. Rows
    with a null id keep their text. Rows that repeat an id must repeat its text; they
    are treated alike.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    texts = text_batches(docs).select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text")).where("doc_id is not null")
    spans = (repeated_spans(texts).groupBy(F.col("doc_id").alias("_repeats_id"))
             .agg(F.collect_set(F.struct("start", "end")).alias("_spans")))

    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for value, ranges in zip(column, found, strict=True):
            value, removed = value.as_py(), []
            for start, end in sorted((r["start"], min(r["end"], len(value))) for r in ranges.as_py() or ()):
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = max(end, removed[-1]["end"])
                else:
                    removed.append({"start": start, "end": end})
            bounds = [0, *(b for r in removed for b in (r["start"], r["end"])), len(value)]
            rows.append({"kept": b"".join(value[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)), "removed": removed})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    joined = docs.join(spans, F.col(f"`{id_col}`") == F.col("_repeats_id"), "left")
    return (joined.withColumn("_cut", cut(text, F.col("_spans")))
            .select(*(F.col(f"`{c}`") for c in docs.columns), "_cut.kept", "_cut.removed"))
