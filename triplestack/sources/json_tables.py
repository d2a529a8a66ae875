"""Nested JSON records as flat tables, each array in a table of its own."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.functions.names import with_column_names, with_table_names
from triplestack.sources.jsonl import classify_json_lines

#: Table rows that a task hands over at once.
ROWS_AT_ONCE = 2000

_CELL = pa.struct([("path", pa.string()), ("value", pa.string())])
_ROWS = pa.schema(
    [
        ("table_name", pa.string()),
        ("id", pa.string()),
        ("parent", pa.string()),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("hidden", pa.list_(_CELL)),
    ]
)
ROW_TYPE = (
    "table_name string, id string, parent string, cells map<string,string>, hidden array<struct<path:string,value:string>>"
)


class _Number(str):
    """A number as it is written."""


def _text(value: object) -> str:
    """A string, number or boolean as a cell's text; half of a surrogate pair becomes ``?``."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str(value)
    return value.removeprefix("http://").encode("utf-8", "replace").decode()


def table_rows(table: str, key: str, line: str, dataset: str) -> Iterator[dict]:
    """The rows of one record: its own, then those of its arrays' elements."""
    record = json.loads(line, parse_int=_Number, parse_float=_Number)
    waiting: list[tuple] = [(table, key, None, record)]
    while waiting:
        name, row_id, parent, value = waiting.pop()
        cells: dict[str, str] = {}
        hidden = []
        inner = [("", value if isinstance(value, dict) else {"value": value})]
        while inner:
            prefix, found = inner.pop()
            for own_key, item in found.items():
                path = prefix + own_key.encode("utf-8", "replace").decode()
                if isinstance(item, dict):
                    inner.append((path + ".", item))
                elif isinstance(item, list):
                    waiting.extend((f"{name}.{path}", f"{row_id}/{path}/{n}", row_id, x) for n, x in enumerate(item, 1))
                elif item is not None:
                    if path in cells:
                        hidden.append({"path": path, "value": cells[path]})
                    cells[path] = dataset + ":" + _text(item)
        yield {"table_name": name, "id": row_id, "parent": parent, "cells": list(cells.items()), "hidden": hidden}


def json_table_rows(lines: DataFrame, dataset: str = "ds") -> DataFrame:
    """(table_name, id, parent, cells, hidden): one row for each record and each element of an array.

    A record's table is named like its file up to the first ``-``, and its id is
    ``dataset:source_file#line_no``.  Nested objects stay in the row, their keys joined by
    dots.  An array's elements are rows of the table ``table.path``; their ids are the
    parent row's id, the path and the position from 1.  An element that is not an object
    counts as one with the key ``value``.  ``cells`` has every string, number and boolean
    as text after ``dataset:``, numbers as written, and strings without a leading
    ``http://``, so that links equal the ids of class tables.  Blank and malformed lines
    are left out.  If keys that contain dots give two values one path, ``hidden`` keeps
    the others.
    """

    def flatten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for table, key, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for row in table_rows(table, key, line, dataset):
                    rows.append(row)
                    if len(rows) == ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, _ROWS)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ROWS)

    file_name = F.regexp_replace(F.substring_index("source_file", "/", -1), r"\.json\z", "")
    key = F.concat(F.lit(dataset + ":"), "source_file", F.lit("#"), "line_no")
    records = classify_json_lines(lines).where(F.col("kind") == "record")
    return records.select(F.substring_index(file_name, "-", 1).alias("kind"), key.alias("key"), "line").mapInArrow(flatten, ROW_TYPE)


def write_json_tables(spark: SparkSession, lines: DataFrame, path: str, dataset: str = "ds", max_parallel: int = 8) -> DataFrame:
    """Write the tables of :func:`json_table_rows` and return all their cells.

    A table lies in ``path/tables/<name>``: ``id``, ``parent`` and a string column for each path,
    null where a row has no value.  Paths that equal ``id`` or ``parent``, or another path
    ignoring case, get a suffix, as in class tables.  The result is (table_name, id,
    parent, path, value).  There is a job for each table; only names reach the driver.
    """
    keyed = json_table_rows(lines, dataset).withColumn("table_key", F.substring(F.sha2("table_name", 256), 1, 16))
    keyed.hint("rebalance", F.col("table_key")).write.partitionBy("table_key").parquet(f"{path}/rows")
    rows = spark.read.schema(keyed.schema).parquet(f"{path}/rows")
    names = with_table_names(rows.select("table_name", "table_key").distinct().withColumnRenamed("table_name", "class"))
    paths = rows.select(F.col("table_name").alias("class"), F.explode(F.map_keys("cells")).alias("property")).distinct()
    columns: dict[str, list] = {}
    for r in with_column_names(paths, ("id", "parent")).orderBy("class", "position").collect():
        columns.setdefault(r["class"], []).append(F.col("cells").getItem(r["property"]).alias(r["column_name"]))

    def write(r) -> None:
        own = rows.where((F.col("table_key") == r["table_key"]) & (F.col("table_name") == r["class"]))
        own.select("id", "parent", *columns.get(r["class"], [])).write.parquet(f"{path}/tables/{r['table_name']}")

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(write, names.collect()))
    every = F.concat(F.transform(F.map_entries("cells"), lambda e: F.struct(e["key"].alias("path"), e["value"].alias("value"))), "hidden")
    return rows.select("table_name", "id", "parent", F.inline(every))
