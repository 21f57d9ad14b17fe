"""Connected components of a graph given as links, by alternating large-star and small-star steps.

Each step joins every link with the smallest neighbour of one of its ends, so
the number of links never grows and long chains fold up in a logarithmic number
of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import materialized


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b): the smallest node of its component.

    Direction, repetition and loops of links do not matter. Nodes without a link to another are absent.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialized(ordered.distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = _to_smallest(materialized(large.distinct(), "links"))
        small = stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialized(small.where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is linked down to one node at most, which is linked down to none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(edges.select("b", F.lit(0)))
    downs = ends.groupBy("node").agg(F.sum("down").alias("downs"), F.min("down").alias("least"))
    return downs.where("downs > 1 OR downs = 1 AND least = 0").isEmpty()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``: the smallest of node ``a`` and all its neighbours ``b``.

    The smallest neighbours are written first, so that the join can split the links of a node that has many.
    """
    low = materialized(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest-neighbours")
    return edges.join(low, "a")
