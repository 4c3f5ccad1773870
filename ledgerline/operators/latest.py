"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str] | str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key`` holding ``values`` of the key's greatest row.

    Rows compare by ``order`` then ``values``, each descending with nulls
    last, so the result is deterministic whatever the partitioning.

    This is a grouped ``max`` over a struct, not a window: Spark combines it
    map-side, so a key holding a third of all rows is reduced in every
    partition before the shuffle instead of landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank_fields = [c for c in order] + [c for c in values if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(rank_fields)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[f"_{rank_fields.index(c)}"].alias(c) for c in values])
