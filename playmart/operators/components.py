"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``): ``root`` is the smallest node reachable.

    Each pass hangs every node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until a pass changes nothing.  Minima are combined
    before each shuffle and passes are stored, so a node with very many links
    is no heavier than others.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, now = None, _digest(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        below = stars.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(below.union(least).distinct())
        before, now = now, _digest(edges)
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
