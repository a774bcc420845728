"""Decoding binary event bodies into text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_CONTROLS = "^[\\x{0}-\\x{20}]+|[\\x{0}-\\x{20}]+\\z"


def decode_body(body: Column | str) -> Column:
    """UTF-8 text of a binary body, trimmed of U+0000..U+0020 at both ends.

    Invalid byte sequences become U+FFFD (``make_valid_utf8``); inner
    characters, case and normalization form are kept.
    """
    body = F.col(body) if isinstance(body, str) else body
    text = F.make_valid_utf8(body.cast("string"))
    return F.regexp_replace(text, _EDGE_CONTROLS, "")
