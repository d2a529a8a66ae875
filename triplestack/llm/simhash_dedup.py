"""Near-duplicate groups by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from triplestack.operators.components import connected_components
from triplestack.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Shingles whose bits are counted at once.
PIECE = 1 << 16
#: The bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Every run of ``shingle_words`` words, repeats included, votes with the
    64 bits of its XXH64 (seed 42); a bit is set if over half of the votes have it.
    Fewer words are one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    pairs = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, len(words) - span)
    ones = np.zeros(2048, np.int64)
    for at in range(0, len(hashes), PIECE):
        octets = hashes[at : at + PIECE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    votes = ones.reshape(8, 256) @ _BITS
    bits = np.packbits(2 * votes.ravel() > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column."""

    @pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) of distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    The 64 bits are cut into so many segments that two such fingerprints differ in
    at most one bit of some segment.  Each fingerprint looks up its own segment
    values, and those one bit away, in tables of all segments; the distance of each
    match is then checked in full.  Values one bit apart have one of even and one of
    odd parity, so only even ones search their neighbours.
    """
    n = max_bits // 2 + 1
    bounds = [64 * i // n for i in range(n + 1)]
    cut = None
    for k, (low, high) in enumerate(itertools.pairwise(bounds)):
        mask = (1 << (high - low)) - 1 if high - low < 64 else -1
        bits = [1 << b if b < 63 else -(1 << 63) for b in range(high - low)]
        part = fingerprints.select(
            "fp",
            F.lit(k).alias("segment"),
            F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(mask)).alias("own"),
            F.array(*map(F.lit, bits)).cast("array<long>").alias("bits"),
        )
        cut = part if cut is None else cut.unionByName(part)
    table = cut.select("segment", F.col("own").alias("value"), F.col("fp").alias("dst"))
    neighbours = F.when(
        F.bit_count("own") % 2 == 0, F.transform("bits", lambda bit: F.col("own").bitwiseXOR(bit))
    ).otherwise(F.array().cast("array<long>"))
    probes = cut.select(
        "segment", F.col("fp").alias("src"), "own", F.explode(F.concat(F.array("own"), neighbours)).alias("value")
    )
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    once = (F.col("own") != F.col("value")) | (F.col("src") < F.col("dst"))
    return probes.join(table, ["segment", "value"]).where(near & once).select("src", "dst")


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` (id, fp, ...) with their ``component``, the least fingerprint linked to theirs, and ``component_id``."""
    groups = stored(rows.groupBy("fp").agg(F.min("id").alias("least")), "simhash-groups")
    linked = connected_components(near_pairs(groups, max_bits)).withColumnRenamed("node", "fp")
    reached = linked.join(groups, "fp").groupBy("component").agg(F.min("least").alias("reached"))
    merged = linked.join(reached, "component").select("fp", "component", "reached")
    classes = groups.join(merged, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), F.coalesce("reached", "least").alias("component_id")
    )
    return rows.join(classes, "fp")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id_col, fingerprint, component_id) of every row.

    ``fingerprint`` is a signed 64-bit integer.  ``component_id`` is the smallest id
    that links of at most ``max_bits`` bits lead to, the row's own included.  Rows
    with equal texts, null and empty ones too, are linked; a null id counts only
    where a group has no other.  Only fingerprints, never texts, are shuffled.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text), shingle_words).alias("fp")), "simhash")
    return _grouped(rows, max_bits).select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Ids may be null, which counts as the largest, or repeat: rows are told apart by
    id and text.  Of rows that share both, one stays.
    """
    text_hash = F.xxhash64(F.col(text))
    rows = docs.select(
        F.col(id_col).alias("id"), fingerprint_of(F.col(text), shingle_words).alias("fp"), text_hash.alias("text_hash")
    )
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "fp", "text_hash")
    first = _grouped(stored(rows, "simhash"), max_bits).groupBy("component").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_text"))
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_hash.alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_text"))
    return whole.join(first, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
