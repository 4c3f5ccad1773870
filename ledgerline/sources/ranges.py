"""Reading a large table in key ranges, each a scan of its own.

The ranges only divide the reading.  Rows whose key is null or outside the
bounds fall into the first or last range, and every range ends where the next
begins, so each row is read exactly once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.tables import replace_table


def range_conditions(column: str, low: float, high: float, count: int) -> list[str]:
    """SQL conditions that split all rows into at most ``count`` ranges of ``column``.

    Bounds that hold fewer whole numbers than ranges give fewer ranges.
    """
    if count < 1:
        raise ValueError(f"at least one range is needed, not {count}")
    if not (math.isfinite(low) and math.isfinite(high)) or low > high:
        raise ValueError(f"not a range: {low} to {high}")
    whole = isinstance(low, int) and isinstance(high, int)
    cuts = [low + (high - low) * i // count if whole else low + (high - low) * i / count for i in range(1, count)]
    cuts = sorted(set(cuts) - {low})
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a!r} AND {column} < {b!r}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]!r} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]!r}"]


def read_table_by_ranges(spark: SparkSession, name: str, column: str, low: float, high: float, count: int,
                         jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """All rows of table ``name``, read in ``count`` ranges of a numeric column.

    Over JDBC each range is one query to the database.  A catalog table is
    scanned once per range; the condition reaches the files, and of a table
    written by :func:`replace_clustered_table` each scan opens only the parts
    that hold its range.
    """
    conditions = range_conditions(column, low, high, count)
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, predicates=conditions, properties=properties or {})
    return reduce(DataFrame.unionAll, [spark.table(name).where(c) for c in conditions])


def column_bounds(spark: SparkSession, name: str, column: str) -> tuple[float, float]:
    """Least and greatest value of a numeric column; (0, 0) when it holds none."""
    low, high = spark.table(name).agg(F.min(column), F.max(column)).first()
    return (0, 0) if low is None else (low, high)


def replace_clustered_table(df: DataFrame, name: str, column: str) -> None:
    """Replace table ``name`` with the rows of ``df`` in the order of ``column``.

    Rows of one value are spread by a hash of the whole row where they are
    too many for one task.
    """
    ordered = df.repartitionByRange(F.col(column), F.xxhash64(*df.columns)).sortWithinPartitions(column)
    replace_table(ordered, name)
