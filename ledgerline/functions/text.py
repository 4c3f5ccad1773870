"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "NULL"
# White space as Unicode defines it: separators and the control characters for tabs and line breaks.
WHITE_SPACE = r"\p{Z}\x09-\x0D\x85"


def is_missing(c: Column) -> Column:
    """True for null text or text made only of spaces.

    ``trim`` removes spaces only, so a tab is a value, not a gap.
    """
    return c.isNull() | (F.trim(c) == F.lit(""))


def fill_missing_text(c: Column, sentinel: str = SENTINEL) -> Column:
    """Missing text becomes ``sentinel``; anything else is kept unchanged.

    Written as a ``coalesce`` ending in a literal so the result is known to
    be non-null, which lets the optimizer drop null checks on it.
    """
    return F.coalesce(F.when(~is_missing(c), c), F.lit(sentinel))


def empty_to_null(c: Column) -> Column:
    """Empty text becomes null; everything else, spaces included, is kept."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def names_nothing(c: Column) -> Column:
    """True for null, the sentinel and text made only of white space of any kind."""
    return c.isNull() | (c == F.lit(SENTINEL)) | ~c.rlike(f"[^{WHITE_SPACE}]")


def folded(c: Column) -> Column:
    """Text without surrounding white space, in lower case, for comparisons."""
    return F.lower(F.regexp_replace(c, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z", ""))


def names_something_sql(c: str) -> str:
    """The opposite of :func:`names_nothing` in DuckDB SQL."""
    return f"({c} <> '{SENTINEL}' AND regexp_matches({c}, '[^{WHITE_SPACE}]'))"
