"""Benchmark questions in documents: repeated benchmark rows and other values."""

from __future__ import annotations

from triplestack.llm import decontaminate

QUESTION = "Which of the seven old bridges over the river was closed for repairs last winter?"
OTHER = "How long does a barge need from the upper lock down to the harbour at low water?"


def test_repeated_benchmark_rows_hide_no_leak(spark):
    asked = [(1, QUESTION), (1, QUESTION), (2, QUESTION), (3, QUESTION), (3, OTHER), (None, OTHER), (None, OTHER)]
    benchmark = spark.createDataFrame(asked, "item_id int, text string")
    docs = spark.createDataFrame([(0, f"Quiz. {QUESTION}"), (1, f"Quiz. {OTHER}"), (2, "Quiz.")], "doc_id long, text string")
    leaks = decontaminate.find_leaks(docs, benchmark).collect()
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in leaks}
    assert len(leaks) == len(found)
    assert found == dict.fromkeys([(0, 1), (0, 2), (0, 3), (1, 3), (1, None)], 1.0)
    assert [r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()] == [2]


def test_names_that_begin_sentences_and_values_of_several_words(spark):
    fruits = "Tom has 3 apples. Tom buys 4 pears. How many fruits does Tom have now?"
    crates = "A farmer near Leeds packs 30 crates with 12 kg of plums each and asks how much all of them weigh."
    benchmark = spark.createDataFrame([(1, fruits), (2, crates)], "item_id int, text string")
    texts = [
        fruits.replace("Tom", "Ann"),
        fruits.replace("Tom", "Mary Ann").replace("3", "1,250"),
        crates.replace("30", "1,250").replace("12", "7.5").replace("Leeds", "New York"),
        "Ann has 3 apples. Bob buys 4 pears. How many fruits does Eve have now?",
        f"he wrote that a{crates[1:]}",
        "Rome has 3 rivers. Rome wants 4 bridges. How many boats does Rome have now?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(0, 1), (1, 1), (2, 2), (4, 2)]
