"""Graph load: stored class tables, catalog, names, modes and the compat rules."""

from __future__ import annotations

import os

import pytest
from conftest import lines_frame
from test_parsing import F1

from triplestack.functions import terms as T
from triplestack.operators import graph as G
from triplestack.plans import load as L


def table_rows(spark, root, cls):
    df = L.open_class_table(spark, root, cls)
    return df.columns, sorted(tuple(r) for r in df.collect())


def test_f1_tables(spark, scratch):
    root = os.path.join(scratch, "g")
    catalog = {r["class"]: r for r in L.load_graph(spark, lines_frame(spark, F1), root, dataset="ds").collect()}
    assert set(catalog) == {"ex.org/ont/Park", "ex.org/ont/Bus-Stop", "ex.org/ont/Place"}
    assert catalog["ex.org/ont/Bus-Stop"]["table_name"] == "ex.org__ont__Bus@Stop"
    cols, rows = table_rows(spark, root, "ex.org/ont/Park")
    assert cols == ["id", "ex.org/ont/area", "ex.org/ont/site", "ex.org/ont/tag", "www.w3.org/2000/01/rdf-schema#label"]
    assert rows == [
        ("ds:ex.org/n1", "", "", 'ds:"pond"', 'ds:"North Green"@en'),
        ("ds:ex.org/n2", 'ds:"12"^^www.w3.org/2001/XMLSchema#int', "ds:https://ex.org/p2", "", ""),
    ]
    assert table_rows(spark, root, "ex.org/ont/Bus-Stop")[1] == [("ds:ex.org/n3", 'ds:"<b>http://x"')]
    assert table_rows(spark, root, "ex.org/ont/Place") == (["id"], [("ds:_:b0",)])
    assert sum(r["n_subjects"] for r in catalog.values()) == 4


def test_f1_compat_cells(spark, scratch):
    root = os.path.join(scratch, "g")
    L.load_graph(spark, lines_frame(spark, F1), root, compat=True)
    cells = {(r["id"], r["property"]): r["value"] for r in L.catalog_cells(spark, root).collect()}
    assert cells[("ds:ex.org/n1", "www.w3.org/2000/01/rdf-schema#label")] == 'ds:"North'
    assert cells[("ds:ex.org/n3", "www.w3.org/2000/01/rdf-schema#label")] == 'ds:"bx"'


def test_existing_root_is_refused_unless_overwrite(spark, scratch):
    root = os.path.join(scratch, "g")
    L.load_graph(spark, lines_frame(spark, F1), root)
    with pytest.raises(FileExistsError):
        L.load_graph(spark, lines_frame(spark, F1), root)
    assert L.load_graph(spark, lines_frame(spark, F1), root, mode="overwrite").count() == 3


def test_empty_input_gives_empty_catalog(spark, scratch):
    root = os.path.join(scratch, "g")
    df = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    assert L.load_graph(spark, df, root).count() == 0


def test_name_collisions_get_hash_suffixes(spark, scratch):
    # Made-up classes and properties whose names collide after cleaning.
    text = "\n".join(
        [
            "<http://ex.org/s1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/a/b> .",
            "<http://ex.org/s2> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/a__b> .",
            "<http://ex.org/s3> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <https://ex.org/C> .",
            "<http://ex.org/s1> <id> \"7\" .",
            '<http://ex.org/s1> <http://ex.org/name> "a" .',
            '<http://ex.org/s1> <http://ex.org/Name> "b" .',
        ]
    )
    root = os.path.join(scratch, "g")
    catalog = {r["class"]: r for r in L.load_graph(spark, lines_frame(spark, text), root).collect()}
    names = [r["table_name"] for r in catalog.values()]
    assert len({n.lower() for n in names}) == 3
    assert catalog["ex.org/a/b"]["table_name"].startswith("ex.org__a__b_")
    assert catalog["ex.org/a__b"]["table_name"].startswith("ex.org__a__b_")
    assert catalog["https://ex.org/C"]["table_name"].startswith("https_____ex.org__C_")
    cols = list(catalog["ex.org/a/b"]["columns"])
    assert cols[0] == "id" and len({c.lower() for c in cols}) == len(cols) == 4
    assert all(c.startswith(p + "_") for c, p in zip(cols[1:], catalog["ex.org/a/b"]["column_properties"]))


def test_untyped_subjects_can_be_dropped_or_refused(spark, scratch):
    text = F1 + '\n<http://ex.org/n9> <http://ex.org/ont/tag> "x" .'
    kept = {r["class"] for r in L.load_graph(spark, lines_frame(spark, text), os.path.join(scratch, "a")).collect()}
    assert "untyped" in kept
    dropped = {r["class"] for r in L.load_graph(spark, lines_frame(spark, text), os.path.join(scratch, "b"), on_untyped="drop").collect()}
    assert "untyped" not in dropped and len(dropped) == 3
    with pytest.raises(Exception):
        L.load_graph(spark, lines_frame(spark, text), os.path.join(scratch, "c"), on_untyped="error")


def test_results_do_not_depend_on_splits_or_shuffle_partitions(spark, scratch, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "triple_lines.parquet"))
    first = os.path.join(scratch, "one")
    L.load_graph(spark, lines.coalesce(1), first)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = os.path.join(scratch, "many")
        L.load_graph(spark, lines.repartition(13), second)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    cells = lambda root: sorted(tuple(r) for r in L.catalog_cells(spark, root).select("class", "id", "column", "value").collect())
    assert cells(first) == cells(second)


def test_reading_all_cells_opens_no_table_to_plan(spark, scratch):
    root = os.path.join(scratch, "g")
    props = ["e/it's", "e/$%7Bx%7D", "e/a.b", "e/p"]
    lines = [f"<http://e/s{i}> <http://{p}> \"v{i}\" ." for i in range(8) for p in (props[i % 4], f"e/q{i}")]
    lines += [f"<http://e/s{i}> {T.RDF_TYPE} <http://e/C{i}> ." for i in range(8)]
    L.load_graph(spark, lines_frame(spark, "\n".join(lines)), root)
    spark.sparkContext.setJobGroup("cells", "cells")
    cells = L.catalog_cells(spark, root)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("cells")) < 8
    want = [(f"e/C{i}", f"ds:e/s{i}", p, p, f'ds:"v{i}"') for i in range(8) for p in (props[i % 4], f"e/q{i}")]
    assert sorted(map(tuple, cells.collect())) == sorted(want)


def test_names_in_table_projections_are_taken_as_written(spark):
    names = ["it's", "a\\n", "${spark.app.name}", "{}", "b`c.d"]
    ents = spark.createDataFrame([("s", {n: f"v{i}" for i, n in enumerate(names)})], "subject string, props map<string,string>")
    table = G.class_table(ents, [(n, n) for n in [*names, "none"]], "d's", "$'")
    assert table.columns == ["id", *names, "none"]
    assert [tuple(r) for r in table.collect()] == [("d's:s", *(f"d's:v{i}" for i in range(5)), "$'")]
