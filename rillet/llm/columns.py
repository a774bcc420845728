"""Column helpers for operators that stay within Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 64


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For every element, ``merge`` of 0 and all long values before it.

    The elements are taken in chunks: first each chunk as a whole, then those before an
    element's own chunk, then those before it in its chunk. So no list is built element
    by element, which would copy it each time.
    """
    zero = F.lit(0).cast("long")

    def first(items: Column, start: Column, n: Column) -> Column:
        return F.aggregate(F.slice(items, start + 1, n), zero, merge)

    def by_chunk(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / CHUNK).cast("int"))
        whole = F.transform(numbers, lambda c: first(items, c * CHUNK, F.lit(CHUNK)))
        before = let(whole, lambda w: F.transform(w, lambda _, c: first(w, F.lit(0), c)))
        return let(before, lambda b: F.transform(items, lambda _, i: merge(
            F.get(b, F.floor(i / CHUNK).cast("int")), first(items, i - i % CHUNK, i % CHUNK))))

    return let(values, by_chunk)


def matches(text: Column, pattern: str, around: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value, near)``, positions in code points.

    ``near`` holds up to ``around`` characters on each side, as far as the next matches.
    The texts between matches and the matches themselves alternate, so their lengths add
    up to the positions.
    """
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                          F.slice(gaps, 2, F.size(gaps)).alias("next"))


    def spans(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))).cast("long"))
        placed = F.arrays_zip(pieces.alias("piece"), running(lengths, lambda a, b: a + b).alias("at"))

        def span(placed: Column) -> Column:
            piece = placed["piece"]
            start = placed["at"] + F.length(piece["gap"])
            near = F.concat(F.right(piece["gap"], F.lit(around)), F.lit(" "), F.left(piece["next"], F.lit(around)))
            return F.struct(start.alias("start"), (start + F.length(piece["value"])).alias("end"),
                            piece["value"].alias("value"), (near if around else F.lit("")).alias("near"))

        return F.transform(F.filter(placed, lambda p: p["piece"]["value"].isNotNull()), span)

    return let(pieces, spans)


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with the ``label`` of each ``(start, end, ...)`` span in its place; ``spans`` are sorted by start.

    A span that begins within an earlier one gets no label, but what it covers beyond goes too.
    """
    def cut(sorted_spans: Column) -> Column:
        covered = running(F.transform(sorted_spans, lambda s: s["end"].cast("long")), lambda a, b: F.greatest(a, b))

        def replaced(item: Column) -> Column:
            span, at = item["span"], item["at"]
            kept = F.substring(text, (at + 1).cast("int"), (span["start"] - at).cast("int"))
            return F.when(span["start"] >= at, F.concat(kept, label(span))).otherwise(F.lit(""))

        return F.array_join(F.transform(F.arrays_zip(sorted_spans.alias("span"), covered.alias("at")), replaced), "")

    last = F.substring(text, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"), F.lit(2**31 - 1))
    return F.concat(let(spans, cut), last)
