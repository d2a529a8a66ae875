"""JSON-lines files: strict record validation, per-file schemas and conversion to Parquet.

Records are parsed by Spark, and the types of all files come from one aggregation that
merges the types of their records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from triplestack.sources.datasets import target_names, write_datasets
from triplestack.sources.lines import distinct_lines

BLANK = r"^[ \t\r\n]*\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Accept objects that repeat a key, of which the last counts, in columns made within the block."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _fractions_as_doubles(line: Column) -> Column:
    """JSON text with an exponent after every fraction, so that 2.0 is not taken for a whole number."""
    parts = F.regexp_extract_all(line, F.lit(_STRING + '|[^"]++|"'), F.lit(0))
    marked = F.transform(
        parts, lambda x: F.when(x.startswith('"'), x).otherwise(F.regexp_replace(x, r"(\.[0-9]++)(?![eE])", "$1e0"))
    )
    return F.array_join(marked, "")


def _parsed(text: Column) -> Column:
    """The value of JSON text that is one object with only white space around it, else null.

    Spark's parser ignores what follows a value.  So the text is put in an array before
    a mark that depends on it: only if one value fills the text, the mark comes second.
    """
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    value = F.try_variant_get(array, "$[0]", "variant")
    is_object = F.schema_of_variant(value).startswith("OBJECT<")
    return F.when((F.try_variant_get(array, "$[1]", "long") == mark) & is_object, value)


def classify_json_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``kind``: ``record`` (one JSON object by RFC 8259), ``blank`` or ``bad``."""
    with _repeated_keys(lines.sparkSession):
        is_record = _parsed(F.col("line")).isNotNull()
        kind = F.when(F.col("line").rlike(BLANK), "blank").when(is_record, "record").otherwise("bad")
        return distinct_lines(lines).withColumn("kind", kind)


def json_bad_records(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one well-formed JSON object, with their length."""
    return (
        classify_json_lines(lines)
        .where(F.col("kind") == "bad")
        .select("source_file", "line_no", F.length("line").cast("int").alias("length"))
    )


def _stored_type(kind: TY.DataType) -> TY.DataType:
    """The type for values of a merged type: mixtures and nulls are strings, wide integers ``decimal(20,0)``."""
    if isinstance(kind, TY.StructType):
        return TY.StructType([TY.StructField(f.name, _stored_type(f.dataType)) for f in kind.fields])
    if isinstance(kind, TY.ArrayType):
        return TY.ArrayType(_stored_type(kind.elementType))
    if isinstance(kind, TY.DecimalType):
        return TY.DoubleType() if kind.scale else TY.DecimalType(20, 0)
    return TY.StringType() if isinstance(kind, TY.NullType | TY.VariantType) else kind


def _read_type(text: str) -> TY.StructType:
    """The type that Spark describes as ``OBJECT<...>``."""
    return _stored_type(TY.DataType.fromDDL(re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda m: m[1] or "STRUCT<", text)))


def _written_type(kind: TY.DataType) -> str:
    """A type in DDL, names quoted where they must be."""
    if isinstance(kind, TY.StructType):
        names = (f.name if re.fullmatch(r"\w+", f.name, re.ASCII) else "`" + f.name.replace("`", "``") + "`" for f in kind.fields)
        return "struct<" + ",".join(f"{n}:{_written_type(f.dataType)}" for n, f in zip(names, kind.fields, strict=True)) + ">"
    return f"array<{_written_type(kind.elementType)}>" if isinstance(kind, TY.ArrayType) else kind.simpleString()


def _file_types(lines: DataFrame) -> DataFrame:
    """(source_file, n_rows, n_bad, type): each file's records, bad lines and the merged type of its records."""
    with _repeated_keys(lines.sparkSession):
        value = _parsed(_fractions_as_doubles(F.col("line")))
        return (
            classify_json_lines(lines)
            .groupBy("source_file")
            .agg(
                F.count_if(F.col("kind") == "record").alias("n_rows"),
                F.count_if(F.col("kind") == "bad").alias("n_bad"),
                F.schema_of_variant_agg(F.when(F.col("kind") == "record", value)).alias("type"),
            )
        )


def json_schema_report(lines: DataFrame) -> DataFrame:
    """Each file's top-level fields and the type that covers all their values, in DDL.

    One small row for each distinct type reaches the driver.
    """
    spark = lines.sparkSession
    types = _file_types(lines).where("n_rows > 0").select("source_file", "type").checkpoint()
    rows = [
        (r["type"], field.name, _written_type(field.dataType))
        for r in types.select("type").distinct().collect()
        for field in _read_type(r["type"]).fields
    ]
    fields = spark.createDataFrame(rows, "merged string, field string, type string")
    return types.withColumnRenamed("type", "merged").join(fields, "merged").select("source_file", "field", "type")


def json_to_parquet(spark: SparkSession, lines: DataFrame, dst: str) -> DataFrame:
    """Convert each JSON-lines file alone: ``x.json`` becomes ``dst/x.parquet``.

    Bad lines are counted and left out, blank ones skipped; missing keys become nulls.
    Parquet cannot hold a struct without fields, so a key whose values are all ``{}`` is
    stored as text.  A file without any key gets a row in the result but no dataset.
    Files of one type are written by one job.  Returns ``(source_file, target, n_rows,
    n_bad)``; one row for each file reaches the driver.
    """
    found = sorted(_file_types(lines).collect(), key=lambda r: r["source_file"])
    targets = target_names([r["source_file"] for r in found], ".json", ".parquet")
    kinds = {text: n for n, text in enumerate(sorted({r["type"] for r in found if r["n_rows"]}))}
    columns = []
    for text in kinds:
        schema = _without_empty(_read_type(text))
        value = F.from_json("line", schema)
        columns.append([value.getField(f.name).alias(f.name) for f in schema.fields] if isinstance(schema, TY.StructType) else [])
    files = [(r["source_file"], target, kinds[r["type"]]) for r, target in zip(found, targets, strict=True) if r["n_rows"]]
    records = classify_json_lines(lines).where(F.col("kind") == "record").select("source_file", "line_no", "line")
    write_datasets(records, files, columns, dst)
    rows = [(r["source_file"], target, r["n_rows"], r["n_bad"]) for r, target in zip(found, targets, strict=True)]
    return spark.createDataFrame(rows, "source_file string, target string, n_rows bigint, n_bad bigint")


def _without_empty(kind: TY.DataType) -> TY.DataType:
    """A type with strings in place of structs that have no fields."""
    if isinstance(kind, TY.StructType):
        fields = [TY.StructField(f.name, _without_empty(f.dataType)) for f in kind.fields]
        return TY.StructType(fields) if fields else TY.StringType()
    return TY.ArrayType(_without_empty(kind.elementType)) if isinstance(kind, TY.ArrayType) else kind
