"""Extracting the client address from one JSON access-log line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.barrier import once

# Lenient only where the log writers are: unquoted field names.  Everything
# else is strict JSON (no single quotes, no NaN, no comments).
_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}


def _parse(line: Column, fields: tuple[str, ...]) -> Column:
    """The line as the first of two array elements; the second marks its end.

    A JSON parser stops after the first value.  In an array with an end mark,
    trailing text or a second object leaves something other than two elements.
    """
    members = ", ".join(f"`{f}`: STRING" for f in (*fields, "_line_end"))
    return F.from_json(F.concat(F.lit("["), line, F.lit(',{"_line_end":"1"}]')),
                       f"ARRAY<STRUCT<{members}>>", _OPTIONS)


def _is_object(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))["_line_end"] == "1"), F.lit(False))


def parse_clientip(line: Column | str) -> Column:
    """Struct ``(is_object BOOLEAN, clientip STRING)`` for one log line.

    ``is_object`` is true when the whole line, white space around it allowed,
    is one JSON object.  ``clientip`` is the last ``clientip`` member: the
    content of a JSON string, or the JSON text of any other value; null when
    the member is missing or JSON null.
    """
    line = F.col(line) if isinstance(line, str) else line
    parsed = _parse(line, ("clientip",))
    is_object = _is_object(parsed)
    return F.struct(is_object.alias("is_object"),
                    F.when(is_object, F.get(parsed, F.lit(0))["clientip"]).alias("clientip"))


def with_clientip(df: DataFrame, line: str = "line", extra: tuple[str, ...] = ()) -> DataFrame:
    """``df`` plus ``is_object`` and ``clientip`` columns judged as in ``parse_clientip``.

    ``extra`` names further top-level members to extract as strings (same
    rules as ``clientip``; null for lines that are not one JSON object).  The
    JSON parse sits alone behind a one-row generator, so it runs once per
    line however many later columns and filters use its result.
    """
    fields = ("clientip", *extra)
    parsed = df.select("*", once(F.struct(_parse(F.col(line), fields).alias("items"))).alias("_json"))
    is_object = _is_object(F.col("_json"))
    return parsed.select(*[F.col(c) for c in df.columns], is_object.alias("is_object"),
                         *[F.when(is_object, F.get("_json", F.lit(0))[f]).alias(f) for f in fields])
