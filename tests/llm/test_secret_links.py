"""Parts of credentials that belong together, whatever their length."""

from __future__ import annotations

import random

from triplestack.llm import secret_scan


def test_long_parts_are_linked_by_the_gap_between_them(spark):
    # The addresses and keys are made up for this test.
    key = "Ab3/" * 10
    texts = [
        "https://a.example/" + "path-" * 100 + " " + key,
        key * 15 + " user=bob",
        "https://a.example/c " + "word " * 90 + key,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, mark="*").collect()}
    assert clean == {0: "* *", 1: "* *", 2: texts[2]}


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    parts = set()
    for _ in range(300):
        start = rng.randrange(4000)
        parts.add((rng.choice("abc"), start, rng.choice(list(secret_scan.PARTS)), start + rng.choice([5, 40, 900])))
    want = {
        p for p in parts
        if any(
            q[0] == p[0] and q[2] in secret_scan.COMPLEMENTS[p[2]] and q[1] - p[3] <= 20 and p[1] - q[3] <= 20
            for q in parts
        )
    }
    rows = spark.createDataFrame(sorted(parts), "text_id string, start int, kind string, end int")
    found = [tuple(r) for r in secret_scan.link_parts(rows.unionByName(rows), 20).collect()]
    assert len(found) == len(want) and set(found) == want
    assert 0 < len(want) < len(parts)
