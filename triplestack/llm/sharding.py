"""Shards of nearly equal size, cut at sampled splitters of the key range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplestack.session import stored

#: The largest piece that moves as a whole, as a share of a shard.
GRAIN = 0.01
#: Units of rows that one range holds, about.
RANGE_UNITS = 100_000
#: Sampled keys for each range.
SAMPLES_PER_RANGE = 16


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are not above the key, by binary search."""
    bounds = F.array(*map(F.lit, splitters)).cast("array<long>")
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(len(splitters).bit_length()))))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at)
    )


def _splitters(units: DataFrame, total: int, n_ranges: int) -> list[int]:
    """Quantiles of a sample in which each unit's chance grows with its bytes."""
    wanted = n_ranges * SAMPLES_PER_RANGE
    chance = F.col("bytes") * (wanted / total)
    draw = F.pmod(F.xxhash64("key", "part", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    sample = sorted(r["key"] for r in units.where(draw < chance).select("key").collect())
    cuts = {sample[len(sample) * n // n_ranges] for n in range(1, n_ranges)} if sample else set()
    return sorted(cuts)


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id_col, size, text_crc32, shard, slot) of every row; shards are nearly equal in bytes.

    ``size`` is the text's UTF-8 length plus 1, so a null text counts 1.  Rows are
    ordered by a hash of their text: equal texts stay together, unless their group
    is larger than a hundredth of a shard; such a group is subdivided by id.
    Sampled splitters cut the order into ranges, whose exact sizes then tell where
    each shard begins.  ``slot`` numbers a shard's rows from 0 without gaps.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-keys",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    grain = max(1, int(total / n_shards * GRAIN))
    # Fewer than n_shards / GRAIN groups can be larger than the grain, so they fit a broadcast.
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > grain)
    parts = large.select("key", F.ceil(F.col("bytes") / grain).alias("parts"))
    rows = rows.join(F.broadcast(parts), "key", "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    )
    units = stored(rows.groupBy("key", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-units")
    n_ranges = max(n_shards, units.count() // RANGE_UNITS)
    units = units.withColumn("range", _range_of(F.col("key"), _splitters(units, total, n_ranges)))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        units.groupBy("range")
        .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        .select("range", F.sum("bytes").over(earlier).alias("bytes_before"), F.sum("n").over(earlier).alias("n_before"))
    )
    within = Window.partitionBy("range").orderBy("key", "part").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(f"{column}_before", F.lit(0)) + F.coalesce(F.sum(column).over(within), F.lit(0))

    middle = (before("bytes") + F.col("bytes") / 2) * n_shards / total
    placed = units.join(F.broadcast(ranges), "range").select(
        "key", "part", F.least(F.floor(middle), F.lit(n_shards - 1)).cast("int").alias("shard"), before("n").alias("place")
    )
    placed = stored(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    placed = placed.join(F.broadcast(firsts), "shard")
    order = Window.partitionBy("key", "part").orderBy("id", "text_crc32")
    return rows.join(placed, ["key", "part"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("place") - F.col("first") + F.row_number().over(order) - 1).cast("long").alias("slot"),
    )
