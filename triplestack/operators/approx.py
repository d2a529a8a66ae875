"""Estimates with stated error: distinct counts, quantiles, frequent values and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.operators import graph as G

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_objects(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per property: exact statement count and a HyperLogLog estimate of distinct objects."""
    return G.data_statements(facts).groupBy("property").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.approx_count_distinct("object", rsd=rsd).cast("double").alias("approx_distinct"),
    )


def approx_subjects_per_class(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per asserted type: a HyperLogLog estimate of distinct subjects with that type."""
    return G.type_assertions(facts).groupBy("class").agg(
        F.approx_count_distinct("subject", rsd=rsd).cast("double").alias("approx_subjects")
    )


def approx_literal_length_quantiles(statements: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cleaned property: literal count, max length and approximate p50/p90/p99 lengths.

    The length counts the characters between the quotes as written.
    """
    lengths = statements.where(
        (F.col("property") != F.lit(T.RDF_TYPE)) & F.col("object").startswith('"')
    ).select(T.clean_iri(F.col("property")).alias("property"), F.length(T.literal_text(F.col("object"))).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("property").agg(
        F.count(F.lit(1)).alias("n_literals"),
        F.max("len").cast("bigint").alias("max_length"),
        q.alias("_q"),
    ).select(
        "property",
        "n_literals",
        "max_length",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def frequent_objects(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per property, objects making up at least ``min_share`` of its statements.

    Counts are exact: a partial aggregation by (property, object), then a join
    with the per-property totals (one row per property).
    """
    data = G.data_statements(facts)
    counts = data.groupBy("property", "object").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("property").agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, "property")
        .where(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select(
            "property",
            "object",
            F.col("n").cast("double").alias("approx_count"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


def class_member_sample(ents: DataFrame, k: int = 100, seed: int = 7, oversample: float = 3.0) -> DataFrame:
    """A uniform sample of ``min(k, n)`` distinct subjects per class.

    Each subject gets a seeded hash in [0, 1); a class's sample is its ``k``
    smallest.  A per-class cut-off keeps about ``oversample * k`` candidates
    (a filter on the members; the cut-off table has one row per class and is
    broadcast by adaptive execution when small), so the final ranking window sees
    only candidates, never a whole class.  A class whose cut-off kept fewer
    than ``min(k, n)`` candidates is redone with all of its members, so the
    result is always exact.
    """
    u = F.pmod(F.xxhash64(F.col("subject"), F.lit(seed)), F.lit(2**62)) / F.lit(float(2**62))
    keyed = ents.select("class", "subject", u.cast("double").alias("u"))
    sizes = G.class_list(ents)
    cut = sizes.select(
        "class",
        "n_subjects",
        F.least(F.lit(1.0), F.lit(oversample * k) / F.col("n_subjects") + F.lit(1e-9)).alias("cut"),
    )
    candidates = keyed.join(cut, "class").where(F.col("u") <= F.col("cut"))
    short = (
        candidates.groupBy("class", "n_subjects")
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") < F.least(F.col("n_subjects"), F.lit(k)))
        .select("class")
    )
    redo = keyed.join(short, "class", "left_semi")
    pool = candidates.select("class", "subject", "u").join(short, "class", "left_anti").unionByName(redo)
    order = Window.partitionBy("class").orderBy("u", "subject")
    return pool.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).select("class", "subject")
