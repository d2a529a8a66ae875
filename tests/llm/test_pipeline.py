"""The corpus pipeline's decisions on a small table."""

from __future__ import annotations

import os
import random

import corpus_pipeline

from triplestack.llm import bpe_codec


def test_each_stage_takes_effect(spark, scratch):
    choice = random.Random(11)
    words = {
        "en": "the of and to in is that for with was this are from have they were which their would there water people".split(),
        "de": "der die und das ist nicht mit auf ein eine sich auch werden nach wird sind aber durch noch wurde zwischen".split(),
    }

    def text(lang):
        return " ".join(choice.choices(words[lang], k=90))

    docs = {n: (text("en" if n % 2 else "de"), "en" if n % 2 else "de") for n in range(80)}
    question = "A farmer has 12 baskets and puts 30 apples in each basket. How many apples does the farmer have in total?"
    key = "AKIA" + "Q7" * 8  # made up for the test
    docs[100] = ("1234 5678 ... 42", None)  # no language
    docs[101] = (docs[5][0], "en")  # copies
    docs[102] = (docs[6][0].title(), "de")
    docs[103] = (docs[7][0] + " " + question + " " + text("en"), "en")  # a leaked question
    docs[104] = (text("en") + f" access {key} was here", "en")  # a secret
    rows = [(n, t, lang, "web", len(t)) for n, (t, lang) in docs.items()]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(range(80)) | {104}
    assert all(r["round_trip"] and r["lang"] == docs[n][1] for n, r in found.items())
    ranks = bpe_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pieces = {number: piece for piece, number in ranks.items()}
    decoded = {n: b"".join(pieces[i] for i in r["ids"]).decode() for n, r in found.items()}
    assert all(decoded[n] == docs[n][0] for n in range(80))
    assert key not in decoded[104] and decoded[104].startswith(docs[104][0][:200])
