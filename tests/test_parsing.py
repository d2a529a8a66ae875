"""Line classification, term parsing and cleaning on made-up N-Triples lines."""

from __future__ import annotations

import pytest
from conftest import lines_frame
from pyspark.sql import functions as F

from triplestack.operators import graph as G
from triplestack.sources import triples as S

# Made-up graph for the tests (geographic example terms).
F1 = """<http://ex.org/n1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/ont/Place> .
<http://ex.org/n1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/ont/Park> .
<http://ex.org/n1> <http://www.w3.org/2000/01/rdf-schema#label> "North Green"@en .
<http://ex.org/n1> <http://ex.org/ont/tag> "trees" .
<http://ex.org/n1> <http://ex.org/ont/tag> "pond" .
<http://ex.org/n2> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/ont/Park> .
<http://ex.org/n2> <http://ex.org/ont/area> "12"^^<http://www.w3.org/2001/XMLSchema#int> .
<http://ex.org/n2> <http://ex.org/ont/site> <https://ex.org/p2> .
<http://ex.org/n3> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/ont/Bus-Stop> .
<http://ex.org/n3> <http://www.w3.org/2000/01/rdf-schema#label> "<b>http://x" .
_:b0 <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://ex.org/ont/Place> ."""


def kinds(spark, text):
    rows = S.classify_lines(lines_frame(spark, text)).orderBy("line_no").collect()
    return [(r["kind"], r["subject"], r["property"], r["object"]) for r in rows]


def test_blank_comment_and_malformed_lines(spark):
    text = "\n".join(
        [
            "",
            "   \t ",
            "# a comment line",
            "  # indented comment",
            "<http://ex.org/a> <http://ex.org/b>",
            '<http://ex.org/a> <http://ex.org/b> "x" ',
            '<http://ex.org/a> <http://ex.org/b> x" .',
            "<br/><http://ex.org/a> <http://ex.org/b> <http://ex.org/c> .",
        ]
    )
    assert [k for k, *_ in kinds(spark, text)] == [
        "blank", "blank", "comment", "comment", "malformed", "malformed", "malformed", "malformed",
    ]


def test_spacing_variants_and_comments_parse(spark):
    text = "\n".join(
        [
            "<http://ex.org/a>\t<http://ex.org/b>\t<http://ex.org/c> .",
            '<http://ex.org/a> <http://ex.org/b> "v"@en-GB.',
            "  <http://ex.org/a> <http://ex.org/b> _:x1 . # trailing comment",
            "<http://ex.org/a><http://ex.org/b><http://ex.org/c>.",
        ]
    )
    got = kinds(spark, text)
    assert all(k == "statement" for k, *_ in got)
    assert got[1][3] == '"v"@en-GB'
    assert got[2][3] == "_:x1"


def test_literals_kept_whole(spark):
    long_text = "a" * 200_000
    text = "\n".join(
        [
            '<http://ex.org/a> <http://ex.org/b> "say \\"hi\\" . now" .',
            f'<http://ex.org/a> <http://ex.org/b> "{long_text}" .',
        ]
    )
    got = kinds(spark, text)
    assert got[0][3] == '"say \\"hi\\" . now"'
    assert got[1][3] == f'"{long_text}"'


def test_scan_fails_on_malformed_unless_dropped(spark):
    df = lines_frame(spark, "<http://ex.org/a> <http://ex.org/b> <http://ex.org/c> .\n<http://ex.org/a> <http://ex.org/b>")
    assert S.triples_scan(df, on_malformed="drop").count() == 1
    with pytest.raises(Exception):
        S.triples_scan(df, on_malformed="error").collect()


def test_copies_of_a_line_count_once(spark):
    rows = [("f", 1, "<http://ex.org/a> <http://ex.org/b> <http://ex.org/c> .")] * 3 + [
        ("f", 2, "<http://ex.org/a> <http://ex.org/b> <http://ex.org/c> .")
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    assert S.triples_scan(df, on_malformed="drop").count() == 2


def test_a_carriage_return_at_the_end_makes_a_line_malformed(spark):
    lines = lines_frame(spark, "<s> <p> <o> .\r\n\r\n<s> <p> <o> .")
    assert [r["line_no"] for r in S.triples_scan(lines, on_malformed="drop").collect()] == [3]
    assert sorted(r["line_no"] for r in S.malformed_lines(lines).collect()) == [1, 2]


def test_lines_are_filtered_before_they_are_shuffled(spark):
    plan = S.malformed_lines(lines_frame(spark, "x"))._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning") :]
    assert "Filter" in shuffled


def test_normalize_cleans_iris_and_datatypes_not_quoted_text(spark):
    facts = G.triples_normalize(S.triples_scan(lines_frame(spark, F1)))
    got = {(r["line_no"]): (r["subject"], r["property"], r["object"]) for r in facts.collect()}
    assert got[1] == ("ex.org/n1", None, "ex.org/ont/Place")
    assert got[7] == ("ex.org/n2", "ex.org/ont/area", '"12"^^www.w3.org/2001/XMLSchema#int')
    assert got[8] == ("ex.org/n2", "ex.org/ont/site", "https://ex.org/p2")
    assert got[10] == ("ex.org/n3", "www.w3.org/2000/01/rdf-schema#label", '"<b>http://x"')
    assert got[11][0] == "_:b0"


def test_compat_split_keeps_three_tokens_and_cleans_literals(spark):
    st = S.triples_scan_compat(lines_frame(spark, F1))
    facts = G.triples_normalize(st, compat=True)
    got = {r["line_no"]: r["object"] for r in facts.collect()}
    assert got[3] == '"North'
    assert got[10] == '"bx"'


def test_subject_class_last_type_and_types(spark):
    facts = G.triples_normalize(S.triples_scan(lines_frame(spark, F1)))
    got = {r["subject"]: (r["class"], list(r["types"]), r["n_props"]) for r in G.subject_class(facts).collect()}
    assert got["ex.org/n1"] == ("ex.org/ont/Park", ["ex.org/ont/Place", "ex.org/ont/Park"], 2)
    assert got["_:b0"] == ("ex.org/ont/Place", ["ex.org/ont/Place"], 0)


def test_last_value_by_position_not_by_value(spark):
    facts = G.triples_normalize(S.triples_scan(lines_frame(spark, F1)))
    got = {(r["subject"], r["property"]): (r["object"], r["n_values"]) for r in G.property_last_value(G.last_statements(facts)).collect()}
    assert got[("ex.org/n1", "ex.org/ont/tag")] == ('"pond"', 2)


def test_untyped_subject_lands_in_untyped(spark):
    text = F1 + '\n<http://ex.org/n9> <http://ex.org/ont/tag> "x" .'
    facts = G.triples_normalize(S.triples_scan(lines_frame(spark, text)))
    classes = {r["class"]: r["n_subjects"] for r in G.class_list(G.entities(G.last_statements(facts))).collect()}
    assert classes["untyped"] == 1
    assert sum(classes.values()) == 5


def test_object_kinds_and_tags(spark):
    from triplestack.functions import terms as T

    df = spark.createDataFrame(
        [("<http://a>",), ("_:b",), ('"x"@EN-gb',), ('"1"^^<http://www.w3.org/2001/XMLSchema#int>',), ('"p"',)], "o string"
    )
    got = df.select(T.object_kind(F.col("o")), T.language_tag(F.col("o")), T.datatype_iri(F.col("o"))).collect()
    assert [r[0] for r in got] == ["iri", "blank", "lang", "typed", "plain"]
    assert got[2][1] == "EN-gb"
    assert got[3][2] == "www.w3.org/2001/XMLSchema#int"
