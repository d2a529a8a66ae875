"""A series of batches merged at once gives a version for each."""

from __future__ import annotations

from functools import reduce

import bruteforce as B
import pyarrow.parquet as pq
import pytest
from conftest import lines_frame
from pyspark.sql import functions as F

from triplestack.plans import load as L
from triplestack.plans import versions as V
from triplestack.plans.merge_series import merge_series, state_spans

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
# Made-up graph files in the order of their arrival: the third is late, the fourth has no statement,
# and the fifth moves the last Park away and brings a class whose name differs from another's in case only.
FILES = {
    "f1": f'<http://e/a> {TYPE} <http://e/Park> .\n<http://e/a> <http://e/p> "1" .\n<http://e/b> {TYPE} <http://e/Stop> .',
    "f3": '<http://e/a> <http://e/p> "3" .\n<http://e/c> <http://e/q> "new" .\nbroken',
    "f2": f'<http://e/a> <http://e/p> "2" .\n<http://e/c> {TYPE} <http://e/Stop> .',
    "f4": "# nothing",
    "f5": f'<http://e/a> {TYPE} <http://e/Stop> .\n<http://e/d> {TYPE} <http://e/stop> .\n<http://e/d> <http://e/class_key> "k" .',
    "f6": '<http://e/b> <http://e/P> "6" .\n<http://e/d> <class_key> "l" .',
}


def expected(names):
    """Every class's rows after the given files, worked out in plain Python: class -> id -> property -> value."""
    facts = B.facts((name, n, line) for name in names for n, line in enumerate(FILES[name].split("\n"), 1))
    tables: dict = {}
    for subject, (cls, _, _) in B.subject_class(facts).items():
        tables.setdefault(cls, {})["ds:" + subject] = {}
    classes = {"ds:" + s: c for s, (c, _, _) in B.subject_class(facts).items()}
    for (subject, prop), (value, _) in B.last_values(facts).items():
        tables[classes["ds:" + subject]]["ds:" + subject][prop] = "ds:" + value
    return tables


def stored(version):
    """The same of a version's stored tables, read file by file."""
    tables = {}
    for t in version["tables"]:
        rows = pq.read_table(t["path"], partitioning=None).to_pylist()
        assert len(rows) == t["n_subjects"]
        columns = dict(zip(t["columns"][1:], t["column_properties"], strict=True))
        assert all(set(r) == {"id", *columns} for r in rows)
        tables[t["class"]] = {r["id"]: {p: r[c] for c, p in columns.items() if r[c] != ""} for r in rows}
    return tables


def test_a_series_has_no_round_of_jobs_for_each_batch(spark, scratch, monkeypatch):
    written, real = [], V.stage
    monkeypatch.setattr(
        "triplestack.plans.merge_series.stage", lambda s, folder, write: (written.append(folder), real(s, folder, write))[1]
    )
    lines = [lines_frame(spark, f'<http://e/s{n}> {TYPE} <http://e/A> .', f"f{n}").withColumn("run", F.lit(f"r{n:02}")) for n in range(20)]
    merge_series(spark, reduce(lambda a, b: a.unionByName(b), lines), f"{scratch}/g", [f"r{n:02}" for n in range(20)])
    assert V.list_versions(spark, f"{scratch}/g").count() == 20
    assert len(written) == 4


def test_a_series_deals_statements_by_subject_once(spark):
    row = (1, "a", "p", None, "1", ("f", 1))
    last = spark.createDataFrame([row], f"batch int, subject string, property string, type string, object string, seq {L.SEQ_TYPE}")
    plan = state_spans(last)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
