"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.llm import (
    bpe_codec,
    decontaminate,
    language_id,
    minhash_dedup,
    secret_scan,
    sharding,
    simhash_dedup,
    token_alignment,
    token_counts,
    token_store,
    topk_search,
    url_filter,
    vector_codes,
)
from triplestack.session import new_work_dir, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _hex(fingerprint: str):
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", _hex("fingerprint"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of every document as ORC and report where each lies in them."""
    path = new_work_dir(spark, "token-ids")
    token_store.write_token_ids(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_store.token_extents(token_store.read_token_ids(spark, path))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    return (
        _table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def _finite_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return _table(spark, tables_dir, "embeddings").where(finite)


def embedding_codes(spark: SparkSession, tables_dir: str, scale: int = 4096) -> DataFrame:
    """A short code for every embedding, its error, and the error summed over embeddings of one label."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = _finite_vectors(spark, tables_dir).select("vec_id", "label", whole.alias("vector"))
    codes, codebooks = vector_codes.compress_vectors(vectors, kept=("label",))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The nearest other embeddings of every ``every``-th one, by inner product of their 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk_search.top_k(
        _finite_vectors(spark, tables_dir).select("vec_id", whole.alias("vector")), F.col("vec_id") % every == 0, k
    )


#: Listed hosts and paths, with their verdicts.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be crawled, by the rule that fits its url best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 16) -> DataFrame:
    """A shard and a place in it for every document, so that shards are nearly equal in bytes."""
    shards = sharding.assign_shards(_table(spark, tables_dir, "documents"), n_shards)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by form, and all spans as ``kind:start:end``."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = F.array(*map(F.lit, [*secret_scan.BASE, *secret_scan.PARTS]))

    def listed(spans: Column) -> Column:
        placed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
        return F.transform(
            F.array_sort(placed), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
        )

    return found.select(
        "doc_id",
        *map(count, secret_scan.BASE),
        F.sha2(_span_text(listed(F.col("base"))).cast("binary"), 256).alias("base_sha256"),
        _span_text(listed(F.concat("base", "linked"))).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain a benchmark question, with the question and how much of it they hold."""
    leaks = decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.drop("text_hash")


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe_codec.encode_text(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe_codec.decode_ids(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are in all documents."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    found = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "linked_a", "linked_b")
    aligned = stored(kept, "token-alignment")
    return token_alignment.rate_links(aligned, token_alignment.pair_counts(aligned))


def document_set_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with similar sets of word pairs that every document belongs to, and which one is kept."""
    found = minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
