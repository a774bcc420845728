"""Dotted IPv4 text <-> 32-bit address number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.barrier import once

# Exactly four dot-separated parts of one to three ASCII digits; \z so that a
# trailing line break does not slip through.
_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _parts(text: Column) -> list[Column]:
    # The pattern is anchored, so either all four groups match or none does
    # (regexp_extract then gives '', which try_cast turns into null).
    return [F.regexp_extract(text, _DOTTED, i).try_cast("bigint") for i in range(1, 5)]


def _number(parts: list[Column]) -> Column:
    ok = parts[0].isNotNull()
    for p in parts:
        ok = ok & p.isNotNull() & (p <= 255)
    return F.when(ok, F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
                  + F.shiftleft(parts[2], 8) + parts[3])


def ipv4_to_number(text: Column | str) -> Column:
    """Address number a*2^24 + b*2^16 + c*2^8 + d, or null when malformed.

    Every part must be one to three ASCII digits with a value of at most 255;
    leading zeros are allowed (``010.001.002.003`` equals ``10.1.2.3``).  IPv6,
    padded, signed, three- or five-part texts give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _number(_parts(text))


def with_ip_number(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus ``out``, the address number of column ``text``.

    The four regular-expression extractions run once per row behind a
    one-row generator; range checks and arithmetic read their results.
    """
    names = [f"_{out}_p{i}" for i in range(4)]
    split = df.select("*", once(F.struct(*[p.alias(n) for p, n in zip(_parts(F.col(text)), names)])))
    return split.select(*[F.col(c) for c in df.columns], _number([F.col(n) for n in names]).alias(out))


def number_to_dotted(num: Column | str) -> Column:
    """Four decimal parts without leading zeros, joined by '.'."""
    num = F.col(num) if isinstance(num, str) else num
    return F.concat_ws(
        ".",
        F.shiftright(num, 24).cast("string"),
        (F.shiftright(num, 16) % 256).cast("string"),
        (F.shiftright(num, 8) % 256).cast("string"),
        (num % 256).cast("string"),
    )
