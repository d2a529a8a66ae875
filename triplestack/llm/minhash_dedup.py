"""Near-duplicate groups by MinHash signatures, banding and confirmed similarities.

The minima of many universal hash functions over a text's set of shingles make its
signature; texts that share a band of it are candidates.  Texts with equal sets are
handled as one.

A group of thousands of near copies fills whole bands, so its pairs are never listed.
Instead texts are compared with leaders of their bands, in turns that join them to
groups.  When the pairs that still lie in different groups have become few, or turns
hardly join any more, all of these are compared.  Where they are still many, most are
too far apart to be linked, and only those that share one of their rarest shingles are
listed.  Candidates are verified by their signatures, then by their full sets.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from triplestack.llm.batches import small_batches
from triplestack.llm.star_components import star_components
from triplestack.session import stored

SHINGLE_WORDS = 5
#: Least similarity of linked texts: shared shingles in a hundred of both texts' shingles.
PERCENT = 80
#: At the least similarity, 3 pairs in a million share no band.
BANDS = 32
BAND_MINIMA = 5
#: Shingles that are hashed at once.
PIECE = 1024
#: Leaders that a text is compared with in a turn.
LEADERS = 3
#: All pairs between groups are compared once they are at most so many for each text in a band.
FEW_PAIRS = 10
#: A turn that finds less than one link in so many texts in bands is the last one.
RARE = 1000
#: Classes of set sizes for each factor of e; sizes of one class differ by 2%.
SIZE_CLASSES = 50

_random = np.random.default_rng(42)
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_MINIMA, np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, BANDS * BAND_MINIMA, np.uint64)
_BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND_MINIMA), np.uint64) | np.uint64(1)
_BAND_OFFSETS = _random.integers(0, 2**63, BANDS, np.uint64)
_NEXT_WORD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, n_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of a text's shingles, as ascending 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    Fewer words than ``n_words`` are one shingle; no words give the empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(n_words, len(words))
    found = hashes[: len(words) - n + 1] if n else hashes
    for k in range(1, n):
        found = found * _NEXT_WORD + hashes[k : len(words) - n + 1 + k]
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The least value that each hash function gives to a non-empty set of shingles."""
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for at in range(0, len(found), PIECE):
        keys = found[at : at + PIECE] >> np.uint64(32)
        hashed = (_FACTORS[:, None] * keys + _OFFSETS[:, None]) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _sketches(n_words: int):
    @arrow_udf("n_shingles long, same binary, bands array<long>, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, same, bands, signatures = [], [], [], []
        for text in texts:  # one at a time, so that a worker holds no second copy of all
            found = shingles(text.as_py(), n_words)
            sizes.append(len(found))
            if len(found):
                minima = signature(found)
                same.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append((minima.reshape(BANDS, -1) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS)
                signatures.append(minima.astype(np.uint8).tobytes())
            else:
                same.append(None)
                bands.append(None)
                signatures.append(None)
        kinds = {"n_shingles": pa.int64(), "same": pa.binary(), "bands": pa.list_(pa.int64()), "signature": pa.binary()}
        bands = [None if own is None else own.view(np.int64) for own in bands]
        columns = zip((sizes, same, bands, signatures), kinds.values(), strict=True)
        return pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in columns], list(kinds))

    return sketch


def _agreement(a: Column, b: Column) -> Column:
    """How many minima of two signatures agree, by their last bytes."""

    @arrow_udf("int")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        own, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pa.array((own == other).sum(axis=1), pa.int32())

    return agree(a, b)


def _similar(a: Column, b: Column, n_words: int, percent: int) -> Column:
    """Whether the full sets of two texts are similar enough."""

    @arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        kept, own = None, None
        found = []
        for text, other in zip(a, b, strict=True):
            text = text.as_py()
            if text != kept:
                kept, own = text, shingles(text, n_words)
            others = shingles(other.as_py(), n_words)
            shared = len(np.intersect1d(own, others, assume_unique=True))
            found.append(100 * shared >= percent * (len(own) + len(others) - shared))
        return pa.array(found, pa.bool_())

    return similar(a, b)


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of ``nodes``; one bit for each text tells every task which to keep, so that no others are shuffled."""
    wanted = nodes.groupBy(F.bitmap_bucket_number("node").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("node")).alias("bits")
    )
    byte = "conv(hex(substring(bits, cast(at DIV 8 AS int) + 1, 1)), 16, 10)"
    placed = texts.withColumns({"bucket": F.bitmap_bucket_number("node"), "at": F.bitmap_bit_position("node")})
    kept = placed.join(F.broadcast(wanted), "bucket").where(f"getbit(cast({byte} AS int), cast(at % 8 AS int)) = 1")
    return kept.select(*texts.columns)


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar: first by signature, then by their full sets."""
    n, share = BANDS * BAND_MINIMA, percent / 100
    enough = n * share - 5 * (n * share * (1 - share)) ** 0.5  # five standard deviations below the mean
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("signature").alias(f"signature_{end}")), end)
    likely = stored(pairs.where(_agreement(F.col("signature_a"), F.col("signature_b")) >= enough).select("a", "b"), "minhash-pairs")
    paired = likely
    for end in ("a", "b"):
        found = _texts_of(likely.select(F.col(end).alias("node")), texts)
        paired = paired.join(found.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return paired.where(_similar(F.col("text_b"), F.col("text_a"), n_words, percent)).select("a", "b")


def _rare_pairs(members: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a shingle which is rare enough in both texts.

    Two sets of known sizes are similar only if they share so many shingles that, with each
    set in order from rare to common, the first shared one lies near both beginnings.  No
    similar pair is missed.  In a large group of near copies the rare shingles are each
    copy's own changes, so copies with too many of them meet no others.
    ``members`` are (node, component).
    """

    @arrow_udf("array<long>")
    def shingled(column: pa.Array) -> pa.Array:
        return pa.array([shingles(text.as_py(), n_words).view(np.int64) for text in column], pa.list_(pa.int64()))

    worded = members.join(_texts_of(members, texts), "node")
    sets = stored(worded.select("node", "component", F.explode(shingled("text")).alias("shingle")), "minhash-shingles")
    common = sets.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = sets.join(common, "shingle").groupBy("node", "component").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("found"))

    share, size, least = percent / (100 + percent), F.col("size"), percent / 100
    classes = F.sequence(*(F.floor(F.log(size * x) * SIZE_CLASSES + e).cast("int") for x, e in ((least, -1e-6), (1 / least, 1e-6))))
    other_size = F.greatest(F.exp(F.col("other") / SIZE_CLASSES), size * least)
    keyed = (
        ranked.select("node", "component", F.size("found").alias("size"), F.posexplode("found").alias("at", "rank"))
        .where((F.col("rank.n") > 1) & (F.col("at") <= size * (1 - least) + 1e-6))
        .select("node", "component", "size", "at", "rank.shingle", F.explode(classes).alias("other"))
        .where(F.col("at") + share * (size + other_size) <= size + 1e-3)
        .select("node", "component", "shingle", F.floor(F.log(size) * SIZE_CLASSES).cast("int").alias("own"), "other")
    )
    keyed = stored(keyed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}), "minhash-rare")
    key = ["shingle", "low", "high"]
    sizes = keyed.groupBy(*key, "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy(*key).agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = stored(keyed.join(largest, key), "minhash-mixed-rare")
    # Of two different groups one is not the largest, whose members need no comparison with each other.
    few = mixed.where("component != largest").select(*key, F.col("node").alias("x"), F.col("component").alias("group_x"), F.col("own").alias("own_x"))
    pairs = few.join(mixed, key).where((F.col("own_x") == F.col("other")) & (F.col("group_x") != F.col("component")))
    return pairs.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()


def _links(rows: DataFrame, nodes: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that join all whose texts are similar, directly or by way of others."""
    texts = rows.select(F.col("row").alias("node"), "text")
    entries = nodes.select("node", F.explode("bands").alias("band"))
    full = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    found = entries.join(full, "band").groupBy("node").agg(F.sum("n").alias("company"), F.collect_list("band").alias("bands"))
    found = stored(found, "minhash-bands")
    links = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for turn in count():
        groups = star_components(links)
        grouped = found.join(groups, "node", "left").select(
            "node", "company", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band")
        )
        # The text that shares most bands is likely the one that a group's copies were made from.
        rank = F.xxhash64("node", "band", F.lit(turn)) if turn else -F.col("company")
        parts = grouped.groupBy("band", "component").agg(F.count("*").alias("n"), F.min(F.struct(rank, "node")).alias("first"))
        mixed = parts.groupBy("band").agg(
            F.min(F.struct("first", "component")).alias("leader"),
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
        )
        mixed = stored(mixed.where("pairs > 0"), "minhash-mixed")
        open_ = stored(grouped.join(mixed.select("band", "leader"), "band"), "minhash-open")
        if (mixed.agg(F.sum("pairs")).first()[0] or 0) <= FEW_PAIRS * open_.count():
            left, right = (open_.select("band", F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in ("a", "b"))
            rest = left.join(right, "band").where("group_a < group_b").select("a", "b").distinct()
            break
        other = F.when(F.col("leader.component") != F.col("component"), F.col("leader.first.node"))
        some = F.slice(F.array_sort(F.collect_set(other)), 1, LEADERS)
        tried = open_.groupBy(F.col("node").alias("a")).agg(some.alias("b")).select("a", F.explode("b").alias("b"))
        new = stored(_confirmed(tried, nodes, texts, n_words, percent), "minhash-links")
        links = links.unionByName(new)
        if new.count() * RARE < open_.count():
            rest = _rare_pairs(open_.select("node", "component").distinct(), texts, n_words, percent)
            break
    return links.unionByName(_confirmed(rest, nodes, texts, n_words, percent))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """(id_col, n_shingles, component_id) of every row.

    Rows are linked if their sets of ``shingle_words`` words share ``percent`` of a
    hundred of all their shingles.  ``component_id`` is the smallest id that links lead
    to, the row's own included; a null id counts only where a group has no other.  Null
    texts and texts without words have no shingles and are linked with nothing.
    """
    sketch = _sketches(shingle_words)(F.col(text)).alias("sketch")
    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"), sketch)
    with small_batches(docs.sparkSession):
        rows = stored(found.select("id", "text", "row", "sketch.*"), "minhash")
        sets = rows.where(F.col("same").isNotNull()).groupBy("same")
        nodes = stored(
            sets.agg(
                F.min("row").alias("node"), F.min("id").alias("least"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
            ),
            "minhash-sets",
        )
        groups = stored(star_components(_links(rows, nodes, shingle_words, percent)), "minhash-groups")
    joined = nodes.select("same", "node", "least").join(groups, "node", "left")
    reached = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("least").alias("reached"))
    named = joined.join(reached, "component", "left").select("same", F.coalesce("reached", "least").alias("component_id"))
    return rows.select("id", "n_shingles", "same").join(named, "same", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
