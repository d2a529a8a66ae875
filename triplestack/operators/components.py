"""Connected components of any edge table, by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplestack.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its least node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats, self-loops and null ends do not matter (a node that only has a
    self-loop or a null partner is not listed).

    Each round first links every node's larger neighbours to its least
    neighbour, then every node and its smaller neighbours to the least of them.
    Both steps keep components intact and shorten all paths, so the rounds grow
    with the logarithm of the graph's size and not with its width.  The loop
    ends when a round changes nothing.
    """
    current = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "components",
    )
    state = _digest(current)
    while state[0]:
        current = stored(_small_star(_large_star(current)), "components")
        previous, state = state, _digest(current)
        if state == previous:
            break
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)")),
        F.sum(F.xxhash64("dst", "src", F.lit(1)).cast("decimal(20,0)")),
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    return (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("least"))
    return (
        moved.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .unionByName(least.select("src", F.col("least").alias("dst")))
        .distinct()
    )
