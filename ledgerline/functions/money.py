"""Exact sums of money that one huge value cannot stop.

Values are summed as decimals with four places.  A value too large for that
type is summed as a double beside them, so it shows in the total instead of
ending the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(30,4)"


def money_parts(c: str) -> list[Column]:
    """Sums of column ``c`` for a first grouping; :func:`money_total` finishes them."""
    exact = F.col(c).try_cast(MONEY)
    return [F.try_sum(exact).alias(f"{c}_exact"), F.sum(F.when(exact.isNull(), F.col(c))).alias(f"{c}_large")]


def _joined(exact: Column, large: Column) -> Column:
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))


def money_total(c: str) -> Column:
    """The total over groups that hold :func:`money_parts`, as double."""
    return _joined(F.try_sum(f"{c}_exact"), F.sum(f"{c}_large"))


def money_sum(c: str) -> Column:
    """The sum of ``c`` in one grouping, as double."""
    exact = F.col(c).try_cast(MONEY)
    return _joined(F.try_sum(exact), F.sum(F.when(exact.isNull(), F.col(c))))
