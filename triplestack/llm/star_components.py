"""Connected components by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplestack.session import stored


def _pointed(links: DataFrame, child: str, parent: str) -> DataFrame:
    """Each link once, from a greater node (``child``) to a smaller one (``parent``)."""
    return links.where(F.col(child) > F.col(parent)).select(F.col(child).alias("child"), F.col(parent).alias("parent")).distinct()


def _large_stars(links: DataFrame) -> DataFrame:
    """Every node's greater neighbours, linked to the least node among it and its neighbours."""
    ends = links.select(F.col("child").alias("hub"), F.col("parent").alias("end")).unionByName(
        links.select(F.col("parent").alias("hub"), F.col("child").alias("end"))
    )
    least = ends.groupBy("hub").agg(F.min("end").alias("least"))
    greater = links.select(F.col("parent").alias("hub"), F.col("child").alias("end"))
    return _pointed(greater.join(least, "hub").select("end", F.least("hub", "least").alias("least")), "end", "least")


def _small_stars(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the least of these."""
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = links.join(least, "child").select(F.col("parent").alias("end"), "least")
    return _pointed(moved.unionByName(least.select(F.col("child").alias("end"), "least")), "end", "least")


def star_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for the nodes of ``links`` that have a link to another one.

    A component is named by its least node, which is listed too.  Direction, repeats,
    links to itself and null ends do not matter.  Both steps keep every component
    together and shorten its paths; the rounds end when all its nodes are linked to its
    least node, which another round would not change.
    """
    rows = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current, before = stored(_pointed(rows, "child", "parent"), "stars"), None
    while (state := tuple(current.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first())) != before and state[0]:
        current, before = stored(_small_stars(_large_stars(current)), "stars"), state
    return current.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    )
