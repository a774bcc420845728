"""Evaluate an expensive struct expression once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(struct_expr: Column) -> Column:
    """Expand a struct into columns through a one-element ``inline`` generator.

    Catalyst freely copies a projected expression into every later column and
    filter that reads it; for a JSON parse or a regular expression that means
    evaluating it many times per row.  A generator output cannot be inlined,
    so the struct is computed exactly once and its fields become columns.
    """
    return F.inline(F.array(struct_expr))
