"""One row of each near-duplicate group, also where ids are missing or repeated."""

from __future__ import annotations

from triplestack.llm import simhash_dedup


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [" ".join(f"{name}{n}" for n in range(60)) for name in ("oak", "elm", "ash", "fir", "yew")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[3]), (None, texts[2]), (7, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[3]), (7, texts[4])}
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len(want) and set(found) == want
