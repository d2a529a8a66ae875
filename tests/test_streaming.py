"""Streams over a landing folder: restart from the checkpoint and late files."""

from __future__ import annotations

import datetime
import os

from triplestack.plans import load as L

T0 = datetime.datetime(2026, 3, 1)

# Made-up landed graph files: (source_file, lines, written hour, arrived hour).
FILES = [
    ("g/f2.nt", [
        "<http://ex.org/s1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/Park> .",
        '<http://ex.org/s1> <http://ex.org/label> "later label" .',
        "<http://ex.org/s1> <http://ex.org/b>",
    ], 5, 6),
    ("g/f3.nt", ['<http://ex.org/s2> <http://ex.org/label> "two" .'], 7, 8),
    ("g/f1.nt", [
        "<http://ex.org/s1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/Place> .",
        '<http://ex.org/s1> <http://ex.org/label> "early label" .',
        '<http://ex.org/s1> <http://ex.org/area> "3" .',
    ], 1, 9),
]


def rows_of(spec):
    name, lines, written, arrived = spec
    return [
        (name, i + 1, line, T0 + datetime.timedelta(hours=written), T0 + datetime.timedelta(hours=arrived))
        for i, line in enumerate(lines)
    ]


def cells(spark, root):
    return sorted(tuple(r) for r in L.catalog_cells(spark, root).select("class", "id", "column", "value").collect())


def test_subjects_are_looked_up_in_their_last_layer(spark, scratch):
    layers = [os.path.join(scratch, f"layer{n}") for n in range(3)]
    # Made-up state: b is no more since the second layer, and a has changed twice.
    for path, rows in zip(layers, [[("a", "A"), ("b", "A"), ("c", "A")], [("a", "B"), ("b", None)], [("a", "C")]], strict=True):
        L.with_class_key(spark.createDataFrame(rows, "subject string, class string")).selectExpr(
            "subject", "cast(map() AS map<string,struct<source_file:string,line_no:bigint>>) AS types",
            "cast(map() AS map<string,struct<object:string,seq:struct<source_file:string,line_no:bigint>>>) AS props",
            "0L AS n_props", "class", "class_key",
        ).write.parquet(path)
    wanted = spark.createDataFrame([("a",), ("a",), ("b",), ("x",), (None,)], "subject string")
    found = L.read_entities(spark, layers, wanted)
    assert [(r["subject"], r["class"]) for r in found.collect()] == [("a", "C")]
    assert found.columns == L.read_entities(spark, layers).columns
