"""Key checks: primary-key violations and orphan references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows ``(table_name, key_value, row_count)`` for null or repeated key values.

    A grouped count with map-side combining; only the violations leave it.
    """
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.filter(F.col("_k").isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col("_k").cast("string").alias("key_value"),
        F.col("row_count"),
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                 reference: str) -> DataFrame:
    """One row ``(reference, orphan_rows)``: child rows whose non-null reference
    matches no parent key.

    Both sides are reduced to one row per key before the anti-join (the child
    side keeps a count), so the shuffle carries distinct keys only and a key
    holding a third of the child rows costs one row, not a skewed task.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    refs = (
        child.select(F.col(column).alias("_ck"))
        .where(F.col("_ck").isNotNull())
        .groupBy("_ck")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    orphans = refs.join(keys, refs["_ck"] == keys["_pk"], "left_anti")
    total = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))
    return total.select(F.lit(reference).alias("reference"), F.col("orphan_rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Positional-free union of frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)
