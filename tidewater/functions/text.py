"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed and
# carriage return.  Other Unicode spaces (no-break, ideographic) are deliberately not included.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def collapse_whitespace(c: Column | str) -> Column:
    """Each maximal run of white space becomes one space.  Nothing is trimmed; NULL stays NULL.

    Idempotent, and never makes a value longer.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " ")


def remove_extra_spaces(df: DataFrame, column_name: str) -> DataFrame:
    """Replace ``column_name`` in place with its white-space-collapsed form."""
    return df.withColumn(column_name, collapse_whitespace(column_name))
