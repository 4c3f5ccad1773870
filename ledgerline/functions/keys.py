"""Stable ids computed from row values.

An id that is a pure function of the values it stands for needs no global
sort, no sequence and no join to look it up: the fact computes the same id
as the dimension, on any executor, in any run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _encoded(c: Column) -> Column:
    # Length-prefixed so that no two different tuples share an encoding;
    # a null gets a marker no prefixed value can equal.
    s = c.cast("string")
    return F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~"))


def stable_id(*cols: Column) -> Column:
    """64-bit id (the first 64 bits of an MD5) of a tuple of values.

    Nulls are distinct from every text, and ``('a', null)`` differs from
    ``(null, 'a')``.
    """
    digest = F.md5(F.concat_ws("|", *[_encoded(c) for c in cols]))
    halves = [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9)]
    # Hex digits always convert; the coalesce only tells the optimizer that
    # the id is never null.
    return F.coalesce(F.shiftleft(halves[0], 32).bitwiseOR(halves[1]), F.lit(0).cast("bigint"))


def distinct_ids(df: DataFrame, id_col: str, grain: list[str]) -> DataFrame:
    """``df`` with every id used once, for ids that are :func:`stable_id` of ``grain``.

    Rows that share an id are ranked by their grain. The first keeps the id,
    each other one gets the id of its grain and rank.
    """
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(*grain))
    ranked = df.withColumn("_rank", rank)
    again = stable_id(*map(F.col, grain), F.col("_rank"))
    return ranked.withColumn(id_col, F.when(F.col("_rank") == 1, F.col(id_col)).otherwise(again)).drop("_rank")


def stable_id_sql(*exprs: str) -> str:
    """The same id as :func:`stable_id`, written in DuckDB SQL."""
    parts = ", ".join(
        f"coalesce(length(CAST({e} AS VARCHAR))::VARCHAR || ':' || CAST({e} AS VARCHAR), '~')"
        for e in exprs
    )
    unsigned = f"CAST(('0x' || substr(md5(concat_ws('|', {parts})), 1, 16)) AS UBIGINT)::HUGEINT"
    return f"CAST(({unsigned} + 9223372036854775808) % 18446744073709551616 - 9223372036854775808 AS BIGINT)"
