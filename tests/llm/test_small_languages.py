"""Languages with few different labelled texts, and tables without labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from triplestack.llm import language_id

ENGLISH = [f"The {n} ships that left the harbour this morning were on their way to the northern islands." for n in "abcdefghijklmnop"]
FINNISH = [f"Aamulla satamasta lähteneet {n} laivat olivat matkalla kohti pohjoisia saaria ja kalavesiä." for n in "abcdefghijklmnop"]


def test_a_language_is_learned_whatever_its_texts_hash_to(spark):
    rows = spark.createDataFrame([("en", t) for t in ENGLISH] + [("fi", t) for t in FINNISH], "lang string, text string")
    aside = F.pmod(F.xxhash64("text"), F.lit(language_id.CALIBRATION_SHARE)) == 0
    one = rows.where((F.col("lang") == "fi") & aside).limit(1)
    few = rows.where("lang = 'en'").unionByName(one).unionByName(one)
    answers = language_id.train(few).predict([ENGLISH[0], FINNISH[0], FINNISH[1]])
    assert list(answers["lang_pred"]) == ["en", "fi", "fi"]
    assert answers["accepted"].all()
    alone = language_id.train(one).predict([FINNISH[0]])
    assert alone["lang_pred"][0] == "fi" and alone["accepted"][0]


def test_without_labels_no_text_has_a_language(spark):
    rows = spark.createDataFrame([(None, ENGLISH[0]), (None, None)], "lang string, text string")
    found = rows.select(language_id.language_of(F.col("text"), language_id.train(rows)).alias("found")).select("found.*")
    assert [tuple(r) for r in found.collect()] == [("und", 0.0, False)] * 2
