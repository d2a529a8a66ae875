"""Typed class tables and flat tables of nested JSON."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from conftest import lines_frame
from pyspark.sql import functions as F

from triplestack import jobs
from triplestack.functions import terms as T
from triplestack.plans import load as L
from triplestack.plans.typed import typed_value, write_typed_tables
from triplestack.sources.json_tables import write_json_tables

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
XSD = "http://www.w3.org/2001/XMLSchema#"
# Made-up graph: the second hut has values that their datatypes don't allow.
HUTS = f"""<http://e/h1> {TYPE} <http://e/Hut> .
<http://e/h1> <http://e/beds> "+12"^^<{XSD}int> .
<http://e/h1> <http://e/open> "1"^^<{XSD}boolean> .
<http://e/h1> <http://e/built> "1999-02-28"^^<{XSD}date> .
<http://e/h1> <http://e/near> <http://e/h2> .
<http://e/h2> {TYPE} <http://e/Hut> .
<http://e/h2> <http://e/beds> "3000000000"^^<{XSD}int> .
<http://e/h2> <http://e/open> "yes"^^<{XSD}boolean> .
<http://e/h2> <http://e/built> "1999-02-29"^^<{XSD}date> .
<http://e/h2> <http://e/near> "the \\"Mill\\"\\n \\q"@en .
<http://e/c1> {TYPE} <http://e/Camp> .
<http://e/d1> {TYPE} <http://e/Dam> ."""


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_typed_tables(spark, scratch):
    root, path = os.path.join(scratch, "g"), os.path.join(scratch, "typed")
    L.load_graph(spark, lines_frame(spark, HUTS), root)
    cells = write_typed_tables(spark, root, path)
    found = {(r["id"][-2:], r["column"][2:]): tuple(r)[3:] for r in cells.collect()}
    assert len(found) == cells.count() == 8
    assert found["h1", "beds"] == (12, None, None, None, None, None)
    assert found["h1", "open"] == (None, None, True, None, None, None)
    assert found["h1", "built"] == (None, None, None, datetime.date(1999, 2, 28), None, None)
    assert found["h1", "near"] == (None, None, None, None, "ds:e/h2", None)
    assert found["h2", "near"] == (None, None, None, None, 'the "Mill"\n \\q', None)
    rejected = {"beds": "3000000000", "open": "yes", "built": "1999-02-29"}
    assert {c: found["h2", c][-1] for c in rejected} == rejected
    assert rows(spark.read.parquet(f"{path}/rejected")) == rows(
        spark.createDataFrame([("e/Hut", "ds:e/h2", f"e/{c}", v) for c, v in rejected.items()])
    )
    huts = spark.read.parquet(f"{path}/tables/e__Hut")
    assert dict(huts.dtypes) == {"id": "string", "e/beds": "int", "e/built": "date", "e/near": "string", "e/open": "boolean"}
    assert huts.where("`e/beds` IS NULL").count() == 1
    assert spark.read.parquet(f"{path}/tables/shared-*").count() == 2  # Camp and Dam have no columns


def test_values_are_exact_or_rejected(spark):
    decimals = {
        "5": "5", "-.5": "-0.5", "7.": "7", "+0.12345678910000": "0.1234567891", "0.12345678912": None, "1e3": None, ".": None,
        "": None, "0" * 40 + "1": "1", "9" * 28: "9" * 28, "1" + "0" * 28: None, " 1": None, "1\n": None,
    }
    table = spark.createDataFrame([(f'"{t}"^^x', t) for t in decimals], "term string, text string")
    typed = table.select("text", typed_value(F.col("term"), F.lit("decimal(38,10)"), "ds").alias("v")).select("text", "v.*")
    for r in typed.collect():
        want = decimals[r["text"]]
        assert r["decimal_value"] == (None if want is None else Decimal(want)), r
        assert r["rejected_text"] == (r["text"] if want is None else None)


def test_escapes(spark):
    texts = {
        r"a\tb\\n": "a\tb\\n", r"\u00e9\U0001F600": "é😀", r"\uD83D\uDE00": r"\uD83D\uDE00", r"\U00110000": r"\U00110000",
        r"\u12": r"\u12", r"\q\'": r"\q'", "plain": "plain", "": "",
    }
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in table.select("t", T.unescape(F.col("t"))).collect()} == texts


# Made-up records.
RECORDS = r"""{"id": 7, "ID": 1.50, "pos": {"lat": 1e2, "in": {"x": true}}, "tags": ["a", null, [2]], "none": null}
{"stops": [{"ref": "http://e/s http://e", "parent": "p", "at": [{"t": "é\ud800"}]}], "pos.lat": "b", "pos": {"lat": "c"}}

{"broken": 
{}"""


def test_json_tables(spark, scratch):
    cells = write_json_tables(spark, lines_frame(spark, RECORDS, "json/trips-p0.json"), scratch)
    first, second = "ds:json/trips-p0.json#1", "ds:json/trips-p0.json#2"
    want = [
        ("trips", first, None, "id", "ds:7"),
        ("trips", first, None, "ID", "ds:1.50"),
        ("trips", first, None, "pos.lat", "ds:1e2"),
        ("trips", first, None, "pos.in.x", "ds:true"),
        ("trips.tags", first + "/tags/1", first, "value", "ds:a"),
        ("trips.tags.value", first + "/tags/3/value/1", first + "/tags/3", "value", "ds:2"),
        ("trips", second, None, "pos.lat", "ds:b"),
        ("trips", second, None, "pos.lat", "ds:c"),
        ("trips.stops", second + "/stops/1", second, "ref", "ds:e/s http://e"),
        ("trips.stops", second + "/stops/1", second, "parent", "ds:p"),
        ("trips.stops.at", second + "/stops/1/at/1", second + "/stops/1", "t", "ds:é?"),
    ]
    assert rows(cells) == sorted(want, key=str)
    trips = spark.read.parquet(f"{scratch}/tables/trips")
    assert trips.count() == 3
    assert len({c.lower() for c in trips.columns}) == len(trips.columns) == 6
    assert spark.read.parquet(f"{scratch}/tables/trips.tags").count() == 3
    assert write_json_tables(spark, lines_frame(spark, "", "json/x.json"), scratch + "/none").count() == 0


def test_json_tables_hold_every_record(spark, odd_dir):
    lines = jobs.table(spark, odd_dir, "json_lines")
    n_bad = jobs.json_bad_records(spark, odd_dir).count()
    n_lines = lines.where(r"line RLIKE '[^ \\t]'").select("source_file", "line_no").distinct().count()
    found = jobs.json_class_tables(spark, odd_dir)
    assert found.where("parent IS NULL").select("id").distinct().count() == n_lines - n_bad
