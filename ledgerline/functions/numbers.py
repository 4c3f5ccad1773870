"""Strict number parsing.

Text must match the pattern as a whole after trimming spaces; anything else
is null.  No thousands separators, no ``NaN`` and no locale forms are
accepted, which keeps the rules identical in every engine.  Patterns end in
``\\z`` because ``$`` also matches before a final line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integer: optional sign, digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(c: Column, type_name: str = "bigint") -> Column:
    """Trimmed plain integer text as ``type_name``; null otherwise or on overflow."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_decimal(c: Column) -> Column:
    """Trimmed decimal text as double; null when it does not match."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_fixed_decimal(c: Column, precision: int, scale: int) -> Column:
    """Trimmed decimal text (no exponent) rounded half away from zero to ``scale``.

    Null when the text does not match or the value does not fit.
    """
    t = F.trim(c)
    wide = t.try_cast("decimal(38,18)")
    return F.when(
        t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"),
        F.round(wide, scale).try_cast(f"decimal({precision},{scale})"),
    )


def zero_if_null(c: Column) -> Column:
    """Null and NaN become 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0).cast("double")).otherwise(c)
