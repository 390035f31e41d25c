"""Connected components of a link table, by alternating star contraction.

Each step links every node to the smallest id it can see, first among larger neighbours and then
among smaller ones, so a chain of n links is done in about log n steps. Both halves are one
pre-aggregated minimum and one join; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.snapshot import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two long columns, ``a`` and ``b``; loops, repeats and both directions are
    fine, rows with a null are ignored.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a > b").distinct())
    edges, before = materialize(edges), None
    while (now := checksum(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        edges = hook(both, both.where("b > a").select("a", "b"))
        edges, before = materialize(hook(edges, edges)), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def hook(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each ``moved`` neighbour, and the node itself, to the node's smallest neighbour."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    relinked = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return relinked.union(smallest.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
