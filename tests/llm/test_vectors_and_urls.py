"""Top-k search and URL rules against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from triplestack.llm import topk_search, url_filter


def test_top_k_equals_brute_force_with_ties(spark):
    vectors = np.random.default_rng(3).integers(-9, 9, (300, 5))
    vectors[100:180] = vectors[100]  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, []), (302, [1, None, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    for r in topk_search.top_k(table, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 300, 20))
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert sorted(got) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]
    few = topk_search.top_k(table.where("vec_id < 4"), F.col("vec_id") == 0, 10)
    assert few.count() == 3
    assert topk_search.top_k(table.limit(0), F.lit(True), 10).count() == 0


def test_blocks_of_vectors_are_never_broadcast(spark):
    queries = spark.createDataFrame([(5, bytearray(40))], "size int, vectors binary")
    candidates = spark.createDataFrame([(5, 0, bytearray(40))], "size int, tile int, candidates binary")
    tiles = topk_search._tiles(queries, candidates.limit(1), 2)
    assert tiles.count() == 1
    plan = tiles._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_top_k_of_large_components_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "TILES", 2)
    monkeypatch.setattr(topk_search, "BLOCK", 50)
    vectors = np.random.default_rng(4).integers(-(2**20), 2**20, (400, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = topk_search.top_k(table, F.col("vec_id") % 20 == 0, 5).collect()
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found) if r["query_id"] == query] == best


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("www.a.com", "/x", "allow"), ("net", "/es/", "block")]
    rules = spark.createDataFrame([*rules, ("net", "/es/", "allow")], "host string, path string, verdict string")
    cases = {
        "http://A.com/xy?q=1": ("a.com/x", "block"),
        "https://m.www.a.com/x#top": ("www.a.com/x", "allow"),
        "http://ba.com/x": ("com/", "allow"),
        "http://a.com?x": (None, "allow"),
        "ftp://b.net/es/1": ("net/es/", "block"),
        "http://b.net/ES/1": (None, "allow"),
        "a.com/x": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == cases
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(cases)
