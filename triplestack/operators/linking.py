"""Links between rows of places and the graph's subjects, by coordinates and by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.operators.profile import DECIMAL_TEXT

MAX_OFFSET = "0.0005"
MAX_EDITS = 2


def comparable_name(text: Column) -> Column:
    """A name in lower case, without spaces and tabs, its backslash escapes decoded."""
    return F.translate(F.lower(T.unescape(text)), " \t", "")


def placed(rows: DataFrame) -> DataFrame:
    """Rows whose coordinates are decimal text, with these as ``y`` and ``x``."""
    text = F.col("lat").rlike(DECIMAL_TEXT) & F.col("lon").rlike(DECIMAL_TEXT)
    y, x = (F.when(text, F.col(c).try_cast("decimal(38,30)")) for c in ("lat", "lon"))
    return rows.withColumns({"y": y, "x": x}).where(F.col("y").isNotNull() & F.col("x").isNotNull())


def link_places(records: DataFrame, subjects: DataFrame, max_offset: str = MAX_OFFSET, max_edits: int = MAX_EDITS) -> DataFrame:
    """(source_file, line_no, place, subject, name_edits) of every record and subject that match.

    ``records`` have ``source_file``, ``line_no``, ``place``, ``lat`` and ``lon``;
    ``subjects`` have ``subject``, ``lat``, ``lon`` and ``labels``.  Both coordinates must
    lie within ``max_offset`` degrees, compared as decimals, and ``max_edits`` single
    characters inserted, deleted or replaced must turn the place into a label.
    Coordinates that are null or not decimal text, null places and subjects without
    labels match nothing.

    Records are searched once for each distinct place and position, in the grid cells
    around it, which are so wide that a match is in the next cell at most.  So a name
    shared by very many rows forms no group.
    """
    width = 2 * float(max_offset)

    def cell(value: Column) -> Column:
        return F.floor(value.cast("double") / width)

    rows = placed(records.where(F.col("place").isNotNull())).select("source_file", "line_no", "place", "y", "x")
    spots = rows.select("place", "y", "x").distinct().withColumn("name", comparable_name(F.col("place")))
    around = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    probes = spots.withColumn("step", F.explode(around)).select(
        "place", "name", "y", "x", (cell(F.col("y")) + F.col("step.a")).alias("row"), (cell(F.col("x")) + F.col("step.b")).alias("column")
    )
    known = placed(subjects).select(
        "subject", F.col("y").alias("own_y"), F.col("x").alias("own_x"), cell(F.col("y")).alias("row"), cell(F.col("x")).alias("column"),
        F.array_distinct(F.transform("labels", comparable_name)).alias("names"),
    )
    limit = F.lit(max_offset).cast("decimal(38,30)")
    near = (F.abs(F.col("y") - F.col("own_y")) <= limit) & (F.abs(F.col("x") - F.col("own_x")) <= limit)
    edits = F.transform("names", lambda own: F.levenshtein("name", own, max_edits))  # -1 beyond the limit
    least = F.array_min(F.filter(edits, lambda n: n >= 0)).cast("int").alias("name_edits")
    matches = probes.join(known, ["row", "column"]).where(near).select("place", "y", "x", "subject", least)
    found = matches.where(F.col("name_edits").isNotNull())
    return rows.join(found, ["place", "y", "x"]).select("source_file", "line_no", "place", "subject", "name_edits")
