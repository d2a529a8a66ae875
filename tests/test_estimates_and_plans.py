"""Estimate bounds against exact answers, and physical-plan checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from triplestack.operators import approx as A
from triplestack.operators import graph as G
from triplestack.plans import load as L
from triplestack.plans.versions import find_version
from triplestack.sources import triples as S


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "triple_lines.parquet"))
    return G.triples_normalize(S.triples_scan(lines, on_malformed="drop")).cache()


def test_approx_distinct_within_five_percent(facts):
    est = {r["property"]: r["approx_distinct"] for r in A.approx_distinct_objects(facts).collect()}
    exact = {
        r["property"]: r["n"]
        for r in G.data_statements(facts).groupBy("property").agg(F.countDistinct("object").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "triple_lines.parquet"))
    st = S.triples_scan(lines, on_malformed="drop")
    got = {r["property"]: r for r in A.approx_literal_length_quantiles(st).collect()}
    from triplestack.functions import terms as T

    lengths = (
        st.where(F.col("object").startswith('"') & (F.col("property") != T.RDF_TYPE))
        .select(T.clean_iri(F.col("property")).alias("p"), F.length(T.literal_text(F.col("object"))).alias("n"))
        .collect()
    )
    by_prop = {}
    for r in lengths:
        by_prop.setdefault(r["p"], []).append(r["n"])
    for p, values in by_prop.items():
        values.sort()
        n = len(values)
        assert got[p]["n_literals"] == n and got[p]["max_length"] == values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < got[p][col] for v in values)
            hi = sum(v <= got[p][col] for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_objects_thresholds(facts):
    got = {(r["property"], r["object"]) for r in A.frequent_objects(facts, 0.01).collect()}
    counts = G.data_statements(facts).groupBy("property", "object").count()
    totals = G.data_statements(facts).groupBy("property").count().withColumnRenamed("count", "total")
    for r in counts.join(totals, "property").collect():
        share = r["count"] / r["total"]
        if share >= 0.01:
            assert (r["property"], r["object"]) in got
        if share < 0.005:
            assert (r["property"], r["object"]) not in got


def test_member_sample_sizes_and_membership(facts):
    ents = G.entities(G.last_statements(facts))
    sizes = {r["class"]: r["n_subjects"] for r in G.class_list(ents).collect()}
    sample = A.class_member_sample(ents, 100).collect()
    per = {}
    for r in sample:
        per.setdefault(r["class"], set()).add(r["subject"])
    members = {(r["class"], r["subject"]) for r in ents.select("class", "subject").collect()}
    assert {c: len(s) for c, s in per.items()} == {c: min(100, n) for c, n in sizes.items()}
    assert all((r["class"], r["subject"]) in members for r in sample)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_build_has_no_python_and_partial_aggregates(facts):
    plan = plan_text(L.entity_state(facts))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_max_by" in plan or "partial_max" in plan


def test_select_id_reads_only_the_id_column(spark, scratch, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "triple_lines.parquet"))
    root = os.path.join(scratch, "g")
    L.load_graph(spark, lines, root)
    table = L.open_class_table(spark, root, "geo.example.org/ont/Park")
    table.createOrReplaceTempView("park_ids")
    plan = plan_text(spark.sql("SELECT id FROM park_ids"))
    assert "ReadSchema: struct<id:string>" in plan


def test_class_table_write_reads_one_stage_partition(spark, scratch, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "triple_lines.parquet"))
    root = os.path.join(scratch, "g")
    L.load_graph(spark, lines, root)
    ents = L.read_entities(spark, find_version(spark, root)["state"])
    members = ents.where(F.col("class_key") == L.class_key_of("geo.example.org/ont/Park"))
    plan = plan_text(members)
    assert "PartitionFilters: [isnotnull(class_key" in plan
