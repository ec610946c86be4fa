"""Connected components of a graph of links, by joins only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import cut_lineage


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to its least neighbour instead of to itself."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    least = least.withColumn("least", F.least("u", "least"))
    moved = edges.join(least, "u")
    if larger_only:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        own = least.select("u", F.col("least").alias("v"))
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(own)
    return moved.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of non-null ids; direction, repeats and links from a
    node to itself don't matter. Each round links all neighbours of a node to the
    least of them, so long chains shorten by half and end as stars. The links stay in
    Spark and are written once a round; the driver sees only a checksum.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges = cut_lineage(edges, "links")
    before = None
    while True:
        sums = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
        now = tuple(edges.agg(*sums).first())
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _to_least(both, larger_only=True)
        edges = cut_lineage(_to_least(stars, larger_only=False), "links")
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
