"""One table over a class and its subclasses, whose members a load stores in a table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.functions.names import with_column_names
from triplestack.operators import graph as G
from triplestack.plans import load as L
from triplestack.plans.versions import find_version


def superclass_table(
    spark: SparkSession, root: str, cls: str, ancestors: DataFrame, dataset: str | None = "ds", missing: str | None = ""
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The members of ``cls`` and of every class below it, and the (property, column) list of the table.

    ``ancestors`` is a hierarchy's (class, ancestor), at any distance.  The columns are
    ``id``, ``class`` (the one whose table holds the row) and one for each property that
    any of these classes has.  They are matched by property, since a property's column
    name can differ between class tables.  Only the files of these classes are read, in
    one pass.
    """
    below = {r["class"] for r in ancestors.where(F.col("ancestor") == cls).select("class").distinct().collect()}
    tables = [t for t in L.read_catalog(spark, root).collect() if t["class"] in below | {cls}]
    properties = sorted({p for t in tables for p in t["properties"]})
    used = spark.createDataFrame([(cls, p) for p in properties], "class string, property string")
    named = with_column_names(used, reserved=("id", "class")).orderBy("position").collect()
    columns = [(r["property"], r["column_name"]) for r in named]
    ents = L.read_entities(spark, find_version(spark, root)["state"])
    classes = [t["class"] for t in tables]
    members = ents.where(F.col("class_key").isin([L.class_key_of(c) for c in classes]) & F.col("class").isin(classes))
    table = G.class_table(members, columns, dataset, missing, [F.col("class").alias("class")])
    return table, columns
