"""Exports of stored class tables: CSV files and N-Triples lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.functions.names import quote_name
from triplestack.plans import load as L
from triplestack.plans.versions import find_version
from triplestack.sources.tabular import csv_export, csv_read_back


def export_class_tables_csv(
    spark: SparkSession, root: str, dst: str, sep: str = ",", header: bool = False, max_parallel: int = 8
) -> DataFrame:
    """Write every stored class table as CSV in its own folder and verify it reads back exactly.

    The check compares an order-independent checksum of the table and of its
    read-back copy: the row count and two sums of salted 64-bit row hashes
    (nulls and empty strings hash differently).  Each side is one scan with a
    partial aggregation, so verifying costs no shuffle.  Returns
    ``(table_name, n_rows)``.
    """

    def export(entry: Row) -> tuple[str, int]:
        table = spark.read.parquet(entry["path"])
        path = f"{dst}/{entry['table_name']}"
        csv_export(table, path, sep=sep, header=header)
        schema = ", ".join(f"{quote_name(c)} string" for c in table.columns)
        back = csv_read_back(spark, path, schema, sep=sep, header=header)
        expected, got = rows_checksum(table), rows_checksum(back)
        if expected != got:
            raise AssertionError(f"CSV export of {entry['table_name']} does not read back to the same rows")
        return entry["table_name"], expected[0]

    entries = sorted(L.read_catalog(spark, root).collect(), key=lambda r: r["table_name"])
    with ThreadPoolExecutor(max_parallel) as pool:
        return spark.createDataFrame(list(pool.map(export, entries)), "table_name string, n_rows bigint")


def rows_checksum(df: DataFrame) -> tuple:
    """(row count, two sums of salted row hashes): equal for equal bags of rows, in any order."""
    cols = [F.coalesce(F.col(quote_name(c)).cast("string"), F.lit("\u0000null")) for c in df.columns]
    nulls = F.array(*[F.col(quote_name(c)).isNull() for c in df.columns]) if df.columns else F.array()
    h1 = F.xxhash64(F.lit("a"), nulls, *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), nulls, *cols).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(h1), F.lit(0)), F.coalesce(F.sum(h2), F.lit(0))).first()
    return int(row[0]), int(row[1]), int(row[2])


def render_term(value: Column, dataset: str | None) -> Column:
    """A stored cell or id back to an N-Triples term (``dataset:`` prefix dropped).

    ``_:`` values are blank nodes; ``https://`` values become ``<value>`` and
    other IRIs ``<http://value>``; a literal keeps its quoted part and tag,
    and its ``^^`` datatype is rendered like an IRI.
    """
    raw = value
    if dataset is not None:
        raw = F.when(value.startswith(dataset + ":"), F.substring(value, F.lit(len(dataset) + 2), F.length(value))).otherwise(value)
    typed = F.regexp_replace(
        F.regexp_replace(raw, r'\^\^(https://[^"]*)$', "^^<$1>"), r'\^\^([^"<][^"]*)$', "^^<http://$1>"
    )
    iri = F.when(raw.startswith("https://"), F.concat(F.lit("<"), raw, F.lit(">"))).otherwise(
        F.concat(F.lit("<http://"), raw, F.lit(">"))
    )
    return F.when(raw.startswith("_:"), raw).when(raw.startswith('"'), typed).otherwise(iri)


def class_table_triples(spark: SparkSession, root: str) -> DataFrame:
    """N-Triples lines of every stored class table: a type line per typed subject, a line per non-empty cell.

    All tables are written from one pass over the entity state that they were made from.
    """
    ents = L.read_entities(spark, find_version(spark, root)["state"])
    listed = ents.join(L.read_catalog(spark, root).select("class"), "class", "left_semi")
    subject = render_term(F.col("subject"), None)
    type_line = F.concat(subject, F.lit(f" {T.RDF_TYPE} "), render_term(F.col("class"), None), F.lit(" ."))

    def line(cell: Column) -> Column:
        value = render_term(cell["value"]["object"], None)
        return F.concat(subject, F.lit(" "), render_term(cell["key"], None), F.lit(" "), value, F.lit(" ."))

    cells = F.transform(F.map_entries("props"), line)
    types = F.when(F.col("class") == T.UNTYPED, F.array().cast("array<string>")).otherwise(F.array(type_line))
    return listed.select(F.explode(F.concat(types, cells)).alias("line"))


def write_ntriples(lines: DataFrame, path: str) -> None:
    """Write lines as N-Triples text files."""
    lines.write.mode("overwrite").text(path)
