"""Scores by rank, without ordering all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def rank_bounds(rows: DataFrame, column: str, parts: int) -> list:
    """The values at places ``ceil(k * n / parts)`` of the ``n`` sorted values, for k from 1 to ``parts - 1``.

    Equal values are counted before they are sorted, so a value that most rows
    share is one row.  The distinct values are sorted in ranges; only the
    count of each range reaches the driver, and only ranges that hold a bound
    are counted through.  Nulls do not take part; no rows have no bounds.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()), "ranges")
    totals = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.sum("n")).collect())
    everything = sum(n for _, n in totals)
    # Places to find in each range, counted from its start.
    places: dict[int, list[int]] = {}
    for k in range(1, parts if everything else 0):
        place = -(-k * everything // parts)
        for part, n in totals:
            if place <= n:
                places.setdefault(part, []).append(place)
                break
            place -= n
    if not places:
        return []
    wanted = F.create_map(*[F.lit(value) for entry in places.items() for value in entry])
    running = F.sum("n").over(Window.partitionBy("range").orderBy(column))
    reached = ranged.where(F.col("range").isin(list(places))).withColumn("upto", running)
    held = F.filter(wanted[F.col("range")], lambda place: (place <= F.col("upto")) & (place > F.col("upto") - F.col("n")))
    found = reached.select(column, F.explode(held)).orderBy(column).collect()
    return [row[0] for row in found]


def rank_score(column: str, bounds: list) -> Column:
    """1 plus the whole part of ``parts * lower / n``, where ``lower`` rows have a smaller value."""
    score = F.lit(1)
    for bound in bounds:
        score = score + (F.col(column) > F.lit(bound)).cast("int")
    return score
