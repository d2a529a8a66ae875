"""Typed class tables: numbers, booleans, dates and plain text in place of literals."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.operators import graph as G
from triplestack.operators.profile import column_type_inference
from triplestack.plans import load as L
from triplestack.plans.versions import find_version, read_catalog

DECIMAL = "decimal(38,10)"
#: Decimal text that the type holds exactly: 28 digits before the point and 10 after it, besides zeros.
_EXACT_DECIMAL = r"^[+-]?(?=\.?[0-9])0*+[0-9]{0,28}(?:\.[0-9]{0,10}+0*+)?\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: The column of a cell that holds values of each type.
VALUE_COLUMNS = {
    "int": "whole_value",
    "bigint": "whole_value",
    DECIMAL: "decimal_value",
    "boolean": "boolean_value",
    "date": "date_value",
    "string": "text_value",
}


def typed_value(term: Column, kind: Column, dataset: str | None) -> Column:
    """A cleaned object term as a struct with one field set: a value of type ``kind``, or ``rejected_text``.

    Literals give what their quoted text denotes.  Text that is no value of the type, or
    one that it can't hold exactly, is rejected and kept as written.  In text columns
    escapes are decoded, and links keep the form that class tables have.
    """
    text = T.cleaned_text(term)
    whole = F.when(text.rlike(r"^[+-]?[0-9]+\z"), F.when(kind == "int", text.try_cast("int").cast("bigint")).otherwise(text.try_cast("bigint")))
    values = {
        "whole_value": F.when(kind.isin("int", "bigint"), whole),
        "decimal_value": F.when((kind == DECIMAL) & text.rlike(_EXACT_DECIMAL), text.try_cast(DECIMAL)),
        "boolean_value": F.when(kind == "boolean", F.when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)),
        "date_value": F.when((kind == "date") & text.rlike(_DATE), text.try_cast("date")),
        "text_value": F.when(kind == "string", F.when(text.isNull(), G.provenance(term, dataset)).otherwise(T.unescape(text))),
    }
    rejected = F.when(F.coalesce(*(v.cast("string") for v in values.values())).isNull(), F.coalesce(text, G.provenance(term, dataset)))
    return F.struct(*(v.alias(name) for name, v in values.items()), rejected.alias("rejected_text"))


def write_typed_tables(spark: SparkSession, root: str, path: str, dataset: str | None = "ds", max_parallel: int = 8) -> DataFrame:
    """Write a typed copy of every class table under ``root``; return all cells.

    A column's type is the one that its literals' common datatype proposes.  The tables
    lie in ``path/tables/<name>``, or in ``path/tables/shared-<key>/class_key=<key>`` for
    classes with the same columns and types, which one job writes.  Rejected values are
    null there and kept in ``path/rejected`` as (class, id, column, rejected_text).

    The result has a row for each cell: class, id, column, a column for each kind of
    value, of which one is set, and ``rejected_text``.
    """
    ents = L.read_entities(spark, find_version(spark, root)["state"])
    current = ents.withColumn("props", F.transform_values("props", lambda _, v: v["object"]))
    schemas = L.schemas_from_catalog(read_catalog(spark, root).collect())
    names = L.vocabulary_frame(spark, schemas).withColumnRenamed("column", "column_name")
    types = {(r["class"], r["column_name"]): r["spark_type"] for r in column_type_inference(current, names).collect()}
    kinds = {s.cls: tuple(types[s.cls, c] for _, c in s.columns) for s in schemas}

    groups: dict[tuple, list[L.ClassSchema]] = {}
    for same in L.same_columns(schemas):
        for s in same:
            groups.setdefault((s.columns, kinds[s.cls], len(same) > 1 or s.cls), []).append(s)

    rows = [(s.cls, p, c, kind) for s in schemas for (p, c), kind in zip(s.columns, kinds[s.cls], strict=True)]
    columns = spark.createDataFrame(rows, "class string, property string, column string, kind string")
    if sum(len(text) for row in rows for text in row) <= L.BROADCAST_CHARS:
        columns = F.broadcast(columns)
    found = current.select("class", "subject", F.explode("props").alias("property", "term")).join(columns, ["class", "property"])
    cells = found.select(
        "class", G.provenance(F.col("subject"), dataset).alias("id"), "column", typed_value(F.col("term"), F.col("kind"), dataset).alias("typed")
    ).select("class", "id", "column", "typed.*")
    cells.write.parquet(f"{path}/cells")
    stored = spark.read.schema(cells.schema).parquet(f"{path}/cells")
    stored.where("rejected_text IS NOT NULL").select("class", "id", "column", "rejected_text").write.parquet(f"{path}/rejected")

    def write(group: list[L.ClassSchema]) -> None:
        keys = [L.class_key_of(s.cls) for s in group]
        members = current.where(F.col("class_key").isin(keys) & F.col("class").isin([s.cls for s in group]))
        values = [
            typed_value(F.col("props").getItem(p), F.lit(kind), dataset).getField(VALUE_COLUMNS[kind]).cast(kind).alias(c)
            for (p, c), kind in zip(group[0].columns, kinds[group[0].cls], strict=True)
        ]
        shared = len(group) > 1
        table = members.select(G.provenance(F.col("subject"), dataset).alias("id"), *values, *(["class_key"] if shared else []))
        name = "shared-" + L.class_key_of("\n".join(s.cls for s in group)) if shared else group[0].table_name
        (table.write.partitionBy("class_key") if shared else table.write).parquet(f"{path}/tables/{name}")

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(write, groups.values()))
    return stored
