"""Short questions, texts with very many matches, and columns with any name."""

from __future__ import annotations

from triplestack.llm.decontaminate import drop_leaks
from triplestack.llm.secret_scan import find_secrets
from triplestack.llm.simhash_dedup import keep_one_of_each

COLUMNS = "doc_id long, text string, _text string, _doc int, _first string, row int, id string, text_hash int"


def test_short_questions_and_clashing_columns(spark):
    # Made-up questions and documents.
    benchmark = spark.createDataFrame(
        [(1, "Where do swallows winter?"), (2, "Why?"), (3, "Name three rivers")], "item_id long, text string"
    )
    rest = ("a", 1, "b", 2, "c", 3)
    texts = [
        "He asked: where do swallows winter? Nobody knew.", "Why? Because swallows winter where it is warm.",
        "name three\nrivers", "Name four rivers", None, "",
    ]
    docs = spark.createDataFrame([(i, text, *rest) for i, text in enumerate(texts)], COLUMNS)
    left = drop_leaks(docs, benchmark)
    assert left.schema == docs.schema
    assert sorted(tuple(r) for r in left.collect()) == [(i, texts[i], *rest) for i in (1, 3, 4, 5)]

    copies = docs.where("doc_id IN (0, 1)").unionByName(docs.where("doc_id = 1"))
    once = keep_one_of_each(copies)
    assert once.schema == docs.schema
    assert sorted(tuple(r) for r in once.collect()) == [(i, texts[i], *rest) for i in (0, 1)]


def test_a_text_with_very_many_secrets(spark):
    n = 60_000
    secret = "0123456789abcdef01234567"  # made up
    docs = spark.createDataFrame([(1, f"é {secret}" * n), (2, "none"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["base"] for r in find_secrets(docs).select("doc_id", "base").collect()}
    assert [(s["start"], s["end"]) for s in found[1]] == [(26 * i + 2, 26 * i + 26) for i in range(n)]
    assert found[2] == found[3] == []
