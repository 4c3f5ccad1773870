"""Connected components of a graph held as a table of links.

Works by alternating star contractions: in each round every node hooks its
larger neighbours, then its smaller ones, to the smallest node it knows, until
each component is a star around its smallest node.  Only grouped minimums and
joins are used, so a node with very many links never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``links`` has two columns of equal type; direction, repeats, self-links and
    links with a null end do not matter.
    """
    a, b = links.columns
    edges = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    edges, before = _written(edges)
    while before[0]:
        edges, after = _written(_hook_smaller(_hook_larger(edges)))
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges in shared storage, with a fingerprint of the whole set."""
    kept = cut_lineage(edges, "links")
    # Summed as decimals: a sum of 64-bit hashes overflows.
    return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least).distinct()
