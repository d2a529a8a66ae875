"""The corpus pipeline: documents from raw text to token ids, one operator per stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one
before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.llm import bpe_codec, decontaminate, language_id, secret_scan, simhash_dedup
from triplestack.session import stored


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no language model explains; ``lang`` becomes the language found."""
    found = language_id.language_of(F.col("text"), language_id.train(docs))
    judged = docs.select(F.struct("*").alias("row"), found.alias("found")).where(F.col("found.accepted"))
    kept = (F.col("found.lang_pred") if c == "lang" else F.col("row")[c] for c in docs.columns)
    return judged.select(*(column.alias(c) for column, c in zip(kept, docs.columns, strict=True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets within texts."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text; the result has ``ids`` in place of ``text``, and checks that they decode to it."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.withColumn("ids", bpe_codec.encode_text(F.col("text"), ranks))
    same = bpe_codec.decode_ids(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", same).drop("text")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
