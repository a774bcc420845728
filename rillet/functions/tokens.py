"""Tokenizing text lines the way the word-count jobs define a word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Split a line at every single space U+0020, JVM ``String.split(" ")`` style.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped,
    an empty line gives one empty token and a line of spaces only gives none.
    Tabs and every other character stay inside tokens; nothing is case-folded
    or normalized.  ``rtrim`` strips spaces only, which is exactly the set of
    trailing empty tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)
    return (F.when((line != F.lit("")) & (stripped == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
