"""Round trips through N-Triples files, late-file flags, linking and suggestions."""

from __future__ import annotations

import datetime
import os

from triplestack.operators import learn as LR
from triplestack.plans import export as X
from triplestack.plans import load as L
from triplestack.sources.lines import read_text_files


def cells(spark, root):
    return sorted(tuple(r) for r in L.catalog_cells(spark, root).select("class", "id", "column", "value").collect())


def test_class_tables_round_trip_through_ntriples_files(spark, scratch, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "triple_lines.parquet"))
    first = os.path.join(scratch, "first")
    L.load_graph(spark, lines, first)
    X.write_ntriples(X.class_table_triples(spark, first), os.path.join(scratch, "nt"))
    again = os.path.join(scratch, "again")
    L.load_graph(spark, read_text_files(spark, os.path.join(scratch, "nt")), again, on_malformed="error")
    assert cells(spark, again) == cells(spark, first)


def test_suggestions_prefer_history_then_values(spark):
    attributes = spark.createDataFrame([("e", "place"), ("e", "lat")], "entity string, attribute string")
    values = spark.createDataFrame(
        [("e", "place", "North Gate"), ("e", "place", "Old Yard"), ("e", "lat", "50.1")],
        "entity string, attribute string, value string",
    )
    history = spark.createDataFrame([("lat", "ex/lat")], "attribute string, property string")
    vocab = spark.createDataFrame([("ex/lat", "ds:lat"), ("ex/label", "ds:label")], "property string, property_name string")
    graph_values = spark.createDataFrame([("ex/label", "north gate"), ("ex/label", "Old Yard")], "property string, value string")
    got = {r["attribute"]: r["property"] for r in LR.attribute_property_suggestion(attributes, values, history, vocab, graph_values).collect()}
    assert got == {"lat": "ex/lat", "place": "ex/label"}


def test_subject_pairs_number_a_hub_in_blocks(spark):
    from triplestack.operators.graph import subject_pairs

    rows = [("hub", f, n, "p", f"{f}{n}") for f in ("a", "b") for n in range(1, 8)] + [("s", "a", 9, None, "t")]
    facts = spark.createDataFrame(rows, "subject string, source_file string, line_no long, property string, object string")
    expected = [("hub", i, "p", row[4]) for i, row in enumerate(rows[:-1], 1)] + [("s", 1, None, "t")]
    for block_size in (1, 3, 100):
        assert sorted(tuple(r) for r in subject_pairs(facts, block_size).collect()) == expected
