"""Link-graph analytics: connected components, hop distance and PageRank.

Nodes are the distinct cleaned subjects; an edge runs from a data
statement's subject to its object when the object is also a node.  All three
algorithms are iterative DataFrame jobs: a join of edges with the current
per-node values and an aggregation by node.  Each round is checkpointed to
the shared folder (``spark.checkpoint.dir``), so lineage stays one round long
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplestack.operators import graph as G
from triplestack.operators.components import connected_components
from triplestack.session import stored


def nodes(facts: DataFrame) -> DataFrame:
    """Distinct cleaned subjects."""
    return facts.select(F.col("subject").alias("node")).distinct()


def directed_edges(facts: DataFrame, node_df: DataFrame | None = None) -> DataFrame:
    """Distinct (src, dst) links between nodes, self-loops kept (callers drop them if needed)."""
    node_df = node_df if node_df is not None else nodes(facts)
    links = G.data_statements(facts).select(F.col("subject").alias("src"), F.col("object").alias("dst")).distinct()
    return links.join(node_df.withColumnRenamed("node", "dst"), "dst", "left_semi")


def link_components(facts: DataFrame) -> DataFrame:
    """Connected components, ignoring direction; each labelled by its least node (code-point order)."""
    node_df = nodes(facts).checkpoint()
    members = connected_components(directed_edges(facts, node_df))
    labels = node_df.join(members, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("subject"), F.col("label").alias("component"), "size"
    )


def link_hop_distance(facts: DataFrame, start: str) -> DataFrame:
    """Least number of directed hops from ``start`` to every reachable node.

    Breadth-first: each round joins the frontier with the edges and keeps
    nodes not reached before.  Adaptive execution turns a small frontier's
    join into a broadcast at run time.
    """
    node_df = nodes(facts)
    edges = directed_edges(facts, node_df).checkpoint()
    reached = node_df.where(F.col("node") == F.lit(start)).select("node", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for hop in itertools.count(1):
        step = (
            frontier.select(F.col("node").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.select(F.col("node").alias("subject"), F.col("hops").cast("int"))


def numbered_links(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes as ``(name, node)`` with a number each, and the distinct links between different ones as numbers.

    What is shuffled again and again, as in :func:`resource_rank`, should be numbers and not names.
    """
    names = stored(nodes(facts).select(F.col("node").alias("name"), F.monotonically_increasing_id().alias("node")), "nodes")
    links = G.data_statements(facts).select("subject", "object").where(F.col("subject") != F.col("object")).distinct()
    ends = links.join(names.select(F.col("name").alias("object"), F.col("node").alias("dst")), "object")
    return names, ends.join(names.select(F.col("name").alias("subject"), F.col("node").alias("src")), "subject").select("src", "dst")


def resource_rank(facts: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """Stationary PageRank over distinct directed links between nodes, self-loops dropped.

    Uniform teleport; nodes without out-links spread their rank evenly over
    all nodes.  Power iteration runs until no node's rank changes by more than
    ``tol`` relative to its value, and fails if ``max_rounds`` do not suffice; ranks sum to 1.  Each round is one join and
    one aggregation, and its ranks are checkpointed to the shared folder: a
    round's plan reads the previous ranks twice, so without the cut the plan
    would double in size every round.
    """
    names, edges = numbered_links(facts)
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("subject"), F.lit(0.0).alias("rank"))
    edges = edges.checkpoint()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint()
    ranks = (
        names.join(out_deg.select(F.col("src").alias("node"), F.lit(False).alias("sink")), "node", "left")
        .select("node", F.coalesce(F.col("sink"), F.lit(True)).alias("sink"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(F.col("sink")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        new = ranks.join(contrib, "node", "left").select(
            "node", "sink", new_rank.alias("rank"), (F.abs(new_rank - F.col("rank")) / new_rank).alias("d")
        )
        new = new.checkpoint()
        stats = new.agg(F.max("d"), F.sum(F.when(F.col("sink"), F.col("rank")))).first()
        ranks = new
        dangling = stats[1] or 0.0
        if stats[0] < tol:
            return names.join(ranks, "node").select(F.col("name").alias("subject"), "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds; allow more rounds")
