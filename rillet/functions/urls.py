"""Values from the query part of a URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEXT = "%[89AB][0-9A-F]"
#: The percent-escaped bytes of one UTF-8 character.
ESCAPED_CHARACTER = "(?i)" + "|".join([
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
    f"%E0%[AB][0-9A-F]{_NEXT}", f"%ED%[89][0-9A-F]{_NEXT}", f"%E[1-9A-CEF]{_NEXT}{_NEXT}",
    f"%F0%[9AB][0-9A-F]{_NEXT}{_NEXT}", f"%F4%8[0-9A-F]{_NEXT}{_NEXT}", f"%F[1-3]{_NEXT}{_NEXT}{_NEXT}"])


def decode_form_value(value: Column) -> Column:
    """``value`` with ``+`` as a space and ``%XX`` as bytes of UTF-8 text.

    Null where an escape is malformed or the bytes aren't valid UTF-8.
    """
    malformed = F.contains(F.regexp_replace(value, ESCAPED_CHARACTER, ""), F.lit("%"))
    return F.when(~malformed, F.try_url_decode(value))


def query_value(query: Column, name: str) -> Column:
    """The decoded value of the first parameter ``name`` in ``a=1&b=2#part``; null without one."""
    pieces = F.split(F.substring_index(query, "#", 1), "&")
    first = F.get(F.filter(pieces, lambda piece: piece.startswith(f"{name}=")), F.lit(0))
    return decode_form_value(F.substring(first, F.lit(len(name) + 2), F.length(first)))
