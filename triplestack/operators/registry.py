"""One identity for each place that several entries describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplestack.operators.components import connected_components
from triplestack.operators.linking import MAX_EDITS, MAX_OFFSET, comparable_name, placed
from triplestack.session import stored

#: A cell's width in parts of the largest offset; below 1, so that all points of a cell are near each other.
CELL = 0.9
#: The cells around one that a near point can lie in, each pair of cells once.
_AROUND = [(a, b) for a in range(3) for b in range(-2, 3) if (a, b) >= (0, 0)]


def place_registry(entries: DataFrame, max_offset: str = MAX_OFFSET, max_edits: int = MAX_EDITS) -> DataFrame:
    """(entry, place, n_entries) of every entry: the least entry of its place, and how many the place has.

    ``entries`` have ``entry`` (unique, of any type that has an order), ``lat``, ``lon`` and
    ``names``.  Two entries match if both coordinates lie within ``max_offset`` degrees,
    compared as decimals, and ``max_edits`` single characters inserted, deleted or
    replaced turn a name of one into a name of the other.  Entries that match, directly or
    through others, are one place.  Entries without names or without two decimal
    coordinates are places of their own.

    Equal names in one cell of a fine grid always match, so they are joined before any
    pairs are listed, however many entries there are.  Names of neighbouring cells are
    compared by their outermost points alone.
    """
    entries = stored(entries.select("entry", "lat", "lon", "names"), "registry-entries")
    width = CELL * float(max_offset)

    def cell(value: Column) -> Column:
        return F.floor(value.cast("double") / width)

    names = F.array_distinct(F.transform(F.filter("names", lambda n: n.isNotNull()), comparable_name))
    points = placed(entries).select("entry", "y", "x", cell(F.col("y")).alias("row"), cell(F.col("x")).alias("column"), F.explode(names).alias("name"))
    points = stored(points, "registry-points")
    spot = ["row", "column", "name"]
    nodes = stored(points.select(*spot).distinct().withColumn("node", F.monotonically_increasing_id()), "registry-nodes")
    outer = points.groupBy(*spot, "y").agg(F.min("x").alias("low"), F.max("x").alias("high")).join(nodes, spot)
    steps = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _AROUND))
    own = outer.withColumn("step", F.explode(steps)).select(
        (F.col("row") + F.col("step.a")).alias("row"),
        (F.col("column") + F.col("step.b")).alias("column"),
        *(F.col(c).alias(f"own_{c}") for c in ("node", "name", "y", "low", "high")),
    )
    limit = F.lit(max_offset).cast("decimal(38,30)")
    near = (
        (F.abs(F.col("y") - F.col("own_y")) <= limit)
        & (F.col("low") - F.col("own_high") <= limit)
        & (F.col("own_low") - F.col("high") <= limit)
    )
    alike = F.levenshtein("name", "own_name", max_edits) >= 0  # -1 beyond the limit
    links = own.join(outer, ["row", "column"]).where((F.col("node") != F.col("own_node")) & near & alike)
    held = stored(points.join(nodes, spot).select("entry", "node"), "registry-names")
    first = held.groupBy("entry").agg(F.min("node").alias("src"), F.max("node").alias("last")).where("src < last")
    same_entry = held.join(first, "entry").select("src", F.col("node").alias("dst"))
    joined = connected_components(links.select(F.col("own_node").alias("src"), F.col("node").alias("dst")).unionByName(same_entry))
    spots = held.groupBy("entry").agg(F.min("node").alias("node")).join(joined, "node", "left")
    placed_entries = stored(spots.select("entry", F.coalesce("component", "node").alias("component")), "registry-places")
    places = placed_entries.groupBy("component").agg(F.min("entry").alias("place"), F.count("*").alias("n_entries"))
    found = placed_entries.join(places, "component").select("entry", "place", "n_entries")
    alone = entries.join(placed_entries, "entry", "left_anti").select("entry", F.col("entry").alias("place"), F.lit(1).cast("bigint").alias("n_entries"))
    return found.unionByName(alone)
