"""URL allow and block lists: a blocked Bloom filter before an exact hash join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplestack.llm.expressions import in_buckets, literal

#: Blocks of 64 bits in the largest filter (8 MB); longer lists only let more false hits through to the join.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its block, from a hash of their own."""
    mask = F.lit(0).cast("long")
    for n in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * n).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, key: str, n_keys: int) -> tuple[Column, int]:
    """The filter's blocks as a literal array, and their number."""
    n_blocks = min(MAX_BLOCKS, 1 << max(0, (n_keys // KEYS_PER_BLOCK).bit_length()))
    blocks = keys.groupBy(_block(F.col(key), n_blocks).alias("bucket")).agg(F.bit_or(_mask(F.col(key))).alias("value"))
    return literal(in_buckets(blocks, n_blocks)), n_blocks


def may_contain(blocks: Column, n_blocks: int, key: Column) -> Column:
    """Whether a key may be in the filter; never false for one that is."""
    mask = _mask(key)
    return F.coalesce(F.get(blocks, _block(key, n_blocks)).bitwiseAND(mask) == mask, F.lit(False))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits urls of its host and
    all subdomains whose path starts with its own.  Of several the longest wins (host
    and path together, then the longer host); if one rule is listed with several
    verdicts, the alphabetically last (``block`` before ``allow``).  A url that no rule
    fits has a null ``rule`` and the ``default`` verdict, and so has a null url.

    Distinct hosts and paths are looked up once each, so repeated urls add no work.
    """
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict")
    sizes = rules.agg(F.count("*"), F.array_sort(F.collect_set(F.length("path")))).first()
    blocks, n_blocks = bloom_filter(listed, "key", sizes[0])

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    lengths = F.filter(
        F.array(*map(F.lit, sizes[1])).cast("array<int>"), lambda n: n <= F.length("path")
    )
    starts = F.transform(lengths, lambda n: F.substring("path", F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(starts, lambda start: F.concat(host, start))))
    possible = (
        parts.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(keys).alias("key"))
        .where(may_contain(blocks, n_blocks, F.col("key")))
    )
    longest = F.struct(F.length("key"), "host_length", "key", "verdict")
    found = possible.join(listed, "key").groupBy("host", "path").agg(F.max(longest).alias("best"))
    return (
        parts.drop("rule", "verdict")
        .join(found, ["host", "path"], "left")
        .withColumns({"rule": F.col("best.key"), "verdict": F.coalesce("best.verdict", F.lit(default))})
        .drop("best")
    )
