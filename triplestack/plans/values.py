"""Value tables: every value of the properties of which class tables keep only the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.operators import graph as G
from triplestack.plans import load as L
from triplestack.plans.versions import find_version
from triplestack.session import stored


def write_value_tables(spark: SparkSession, root: str, facts: DataFrame, path: str, dataset: str | None = "ds") -> DataFrame:
    """Write a table of all values for each (class, property) in which a subject has several; return their rows.

    ``facts`` are the statements that the class tables under ``root`` were loaded from.
    The rows are (class, property, id, value, is_last); ``is_last`` marks the value in
    the class table's cell.  A table lies in ``path/class_key=<key>/property_key=<key>``,
    with the keys of :func:`~triplestack.plans.load.class_key`.  One job writes them all,
    and tables of any size are split by size.
    """
    values = stored(G.data_statements(facts).select("subject", "property", "object").distinct(), "values")
    repeated = values.groupBy("subject", "property").agg(F.count("*").alias("n")).where("n > 1").select("subject", "property")
    ents = L.read_entities(spark, find_version(spark, root)["state"])
    cells = ents.select("class", "subject", F.explode("props").alias("property", "cell"))
    several = stored(cells.join(repeated, ["subject", "property"], "left_semi").select("class", "property").distinct(), "several")
    kept = cells.join(several, ["class", "property"], "left_semi").select("class", "subject", "property", F.col("cell.object").alias("last"))
    rows = values.join(kept, ["subject", "property"]).select(
        "class",
        "property",
        G.provenance(F.col("subject"), dataset).alias("id"),
        G.provenance(F.col("object"), dataset).alias("value"),
        (F.col("object") == F.col("last")).alias("is_last"),
        L.class_key(F.col("class")).alias("class_key"),
        L.class_key(F.col("property")).alias("property_key"),
    )
    keys = ["class_key", "property_key"]
    rows.hint("rebalance", *map(F.col, keys)).write.partitionBy(*keys).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop(*keys)
