"""Graph operators against plain-Python brute force on the odd-rows tables."""

from __future__ import annotations

import os
from collections import Counter

import bruteforce as B
import pytest
from pyspark.sql import functions as F

from triplestack.functions.names import with_column_names
from triplestack.operators import graph as G
from triplestack.operators import profile as P
from triplestack.sources import triples as S


@pytest.fixture(scope="module")
def graph(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "triple_lines.parquet"))
    rows = [(r["source_file"], r["line_no"], r["line"]) for r in lines.collect()]
    facts = G.triples_normalize(S.triples_scan(lines, on_malformed="drop"))
    return lines, rows, facts


def test_line_kinds_match_independent_scanner(spark, graph):
    lines, rows, _ = graph
    expected = {}
    for f, n, line in rows:
        expected[(f, n)] = B.parse_line(line)[0]
    got = {(r["source_file"], r["line_no"]): r["kind"] for r in S.classify_lines(lines).collect()}
    assert got == expected


def test_subject_class_matches(spark, graph):
    _, rows, facts = graph
    expected = B.subject_class(B.facts(rows))
    got = {r["subject"]: (r["class"], list(r["types"]), r["n_props"]) for r in G.subject_class(facts).collect()}
    assert got == expected


def test_property_last_value_matches(spark, graph):
    _, rows, facts = graph
    expected = B.last_values(B.facts(rows))
    got = {(r["subject"], r["property"]): (r["object"], r["n_values"]) for r in G.property_last_value(G.last_statements(facts)).collect()}
    assert got == expected


def test_class_list_sums_to_subjects(spark, graph):
    _, rows, facts = graph
    ents = G.entities(G.last_statements(facts))
    total = sum(r["n_subjects"] for r in G.class_list(ents).collect())
    assert total == len({s for _, _, s, _, _ in B.facts(rows)})


def test_file_load_report_accounts_for_every_line(spark, graph):
    lines, rows, _ = graph
    report = {r["source_file"]: r for r in S.file_load_report(lines).collect()}
    per_file = Counter(f for f, _, _ in rows)
    distinct = {}
    for f, n, line in rows:
        distinct[(f, n)] = line
    for f, n_rows in per_file.items():
        r = report[f]
        kinds = Counter(B.parse_line(line)[0] for (ff, _), line in distinct.items() if ff == f)
        assert r["n_rows"] == n_rows
        assert r["n_repeated"] == n_rows - sum(kinds.values())
        assert (r["n_blank"], r["n_comment"], r["n_malformed"], r["n_statements"]) == (
            kinds["blank"], kinds["comment"], kinds["malformed"], kinds["statement"],
        )


def test_duplicate_triples_match(spark, graph):
    lines, rows, _ = graph
    distinct = {}
    for f, n, line in rows:
        distinct[(f, n)] = line
    by_triple = {}
    for (f, n), line in distinct.items():
        kind, terms = B.parse_line(line)
        if kind == "statement":
            by_triple.setdefault(terms, []).append(f)
    expected = {t: (len(fs), len(set(fs))) for t, fs in by_triple.items() if len(fs) >= 2}
    got = {(r["subject"], r["property"], r["object"]): (r["n_lines"], r["n_files"]) for r in P.duplicate_triples(S.triples_scan(lines, on_malformed="drop")).collect()}
    assert got == expected


def test_class_table_cells_bind_by_name(spark, graph):
    _, rows, facts = graph
    ents = G.entities(G.last_statements(facts))
    cls = G.class_list(ents).orderBy(F.col("n_subjects").desc()).first()["class"]
    members = ents.where(F.col("class") == cls)
    named = with_column_names(G.class_properties(members).select("class", "property")).collect()
    columns = [(r["property"], r["column_name"]) for r in sorted(named, key=lambda r: r["position"])]
    assert len({c.lower() for _, c in columns} | {"id"}) == len(columns) + 1
    table = G.class_table(members, columns, dataset="ds")
    last = B.last_values(B.facts(rows))
    for r in table.collect():
        cells = r.asDict()
        subject = cells["id"][3:]
        for p, c in columns:
            value = last.get((subject, p))
            assert cells[c] == ("ds:" + value[0] if value else "")


def test_class_results_need_no_copy_removal(spark, graph):
    lines, rows, _ = graph
    raw_facts = G.triples_normalize(S.triples_scan(lines, on_malformed="drop", dedupe=False))
    expected = B.subject_class(B.facts(rows))
    got = {r["subject"]: (r["class"], list(r["types"]), r["n_props"]) for r in G.subject_class(raw_facts).collect()}
    assert got == expected
