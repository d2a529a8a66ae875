"""Stored versions of class tables: stops at any stage, overwrites, rollbacks and withdrawn files."""

from __future__ import annotations

import os

import pytest
from conftest import lines_frame

from triplestack.plans import load as L
from triplestack.plans import versions as V

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
# Made-up graph files; the second moves s1 to another class and replaces its label.
FIRST = f'''<http://ex.org/s1> {TYPE} <http://ex.org/Park> .
<http://ex.org/s1> <http://ex.org/label> "one" .
<http://ex.org/s2> {TYPE} <http://ex.org/Stop> .
<http://ex.org/s3> {TYPE} <http://ex.org/Park> .'''
SECOND = f'''<http://ex.org/s1> {TYPE} <http://ex.org/Place> .
<http://ex.org/s1> <http://ex.org/label> "uno" .
<http://ex.org/s3> <http://ex.org/label> "three" .
broken'''


@pytest.fixture()
def files(spark):
    return lines_frame(spark, FIRST, "f1"), lines_frame(spark, SECOND, "f2")


def cells(spark, root):
    return sorted(tuple(r) for r in L.catalog_cells(spark, root).select("class", "id", "column", "value").collect())


def loaded(spark, lines, root):
    L.load_graph(spark, lines, root)
    return cells(spark, root)


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call=1):
    """Make the ``call``-th use of a function fail, as if the job were stopped there."""
    real, calls = getattr(module, name), []

    def fail(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, fail)


STAGES = [(L, "write_entities"), (L, "class_schemas"), (L, "write_class_tables")]


@pytest.mark.parametrize(("module", "name"), [*STAGES, (L, "publish")])
def test_a_stopped_load_continues(spark, scratch, files, monkeypatch, module, name):
    root = os.path.join(scratch, "g")
    with monkeypatch.context() as patch:
        stop_at(patch, module, name)
        with pytest.raises(Stopped):
            L.load_graph(spark, files[0], root, run="first")
    assert V.find_version(spark, root) is None
    L.load_graph(spark, files[0], root, run="first")
    L.load_graph(spark, files[0], root, run="first")
    assert V.list_versions(spark, root).count() == 1
    assert cells(spark, root) == loaded(spark, files[0], os.path.join(scratch, "fresh"))


def test_restricted_load_names_tables_as_a_full_one(spark, scratch):
    text = f"<http://ex.org/a> {TYPE} <http://ex.org/o/Stop> .\n<http://ex.org/b> {TYPE} <http://ex.org/o/stop> ."
    lines = lines_frame(spark, text)
    full = L.load_graph(spark, lines, os.path.join(scratch, "full")).where("class = 'ex.org/o/Stop'").collect()
    one = L.load_graph(spark, lines, os.path.join(scratch, "one"), classes=["ex.org/o/Stop"]).collect()
    assert [r["table_name"] for r in one] == [r["table_name"] for r in full]


def test_classes_with_the_same_columns_share_a_job(spark, scratch, monkeypatch):
    # Made-up graph: 40 classes with a name each, one with a column called class_key, one without properties.
    lines = [f'<e/s{i}> {TYPE} <e/C{i}> .\n<e/s{i}> <e/name> "{i}" .' for i in range(40)]
    lines += [f"<e/a> {TYPE} <e/A> .", f"<e/b> {TYPE} <e/B> .", '<e/b> <class_key> "k" .', f"<e/d> {TYPE} <e/D> ."]
    written, real = [], L.write_class_tables
    monkeypatch.setattr(L, "write_class_tables", lambda ents, group, *rest: (written.append(len(group)), real(ents, group, *rest)))
    root = os.path.join(scratch, "g")
    catalog = L.load_graph(spark, lines_frame(spark, "\n".join(lines), "f1"), root).collect()
    assert sorted(written) == [1, 2, 40]
    assert len({r["path"] for r in catalog}) == 43
    for i in (0, 39):
        table = L.open_class_table(spark, root, f"e/C{i}")
        assert table.columns == ["id", "e/name"]
        assert [tuple(r) for r in table.collect()] == [(f"ds:e/s{i}", f'ds:"{i}"')]
    assert L.open_class_table(spark, root, "e/B").columns == ["id", "class_key"]
    assert [tuple(r) for r in L.open_class_table(spark, root, "e/D").collect()] == [("ds:e/d",)]
    state = V.find_version(spark, root)["state"][0]
    files = [f for _, _, names in os.walk(state) for f in names if f.endswith(".parquet")]
    assert len(files) == 43
