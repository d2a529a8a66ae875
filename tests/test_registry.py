"""One identity for each place, against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from triplestack import jobs
from triplestack.operators.registry import place_registry


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def registry(entries):
    """(least entry, size) of every entry's place, by comparing all pairs; rows are (entry, lat, lon, names)."""
    group = {e[0]: e[0] for e in entries}

    def root(e):
        while group[e] != e:
            e = group[e]
        return e

    known = [(e, Decimal(lat), Decimal(lon), [n.lower().replace(" ", "") for n in names]) for e, lat, lon, names in entries if lat and lon and names]
    for i, (a, y, x, own) in enumerate(known):
        for b, y2, x2, others in known[:i]:
            if max(abs(y - y2), abs(x - x2)) <= Decimal("0.0005") and any(edits(m, n) <= 2 for m in own for n in others):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    roots = [root(e) for e in group]
    return {e: (root(e), roots.count(root(e))) for e in group}


def test_places_equal_brute_force(spark):
    choice = random.Random(3)
    names = ["North Gate", "nrth gate", "North Gat", "Mill Lane", "Mil Lane", "Mill Lne 2", "Quay"]
    entries = [
        (
            n,
            f"{50 + choice.randrange(-40, 40) / 10000:.5f}",
            f"{choice.randrange(-30, 30) / 10000}",
            choice.sample(names, choice.choice((1, 1, 2))),
        )
        for n in range(260)
    ]
    entries += [(300, None, "0", ["Quay"]), (301, "50", "0", []), (302, "50", "0", None), (303, "5e1", "0", ["Quay"])]
    table = spark.createDataFrame(entries, "entry int, lat string, lon string, names array<string>")
    entries[-1] = (303, None, "0", ["Quay"])
    want = registry(entries)
    assert 20 < len({place for place, _ in want.values()}) < 250
    found = {r["entry"]: (r["place"], r["n_entries"]) for r in place_registry(table.repartition(5)).collect()}
    assert found == want
    assert place_registry(table.limit(0)).count() == 0


def test_every_stop_is_listed_once(spark, odd_dir):
    found = jobs.stop_registry(spark, odd_dir).cache()
    keys = found.select("subject", "source_file", "line_no")
    assert keys.distinct().count() == found.count()
    assert found.where("subject IS NOT NULL").count() == jobs.subject_class(spark, odd_dir).where(F.col("class") == jobs.BUS_STOP).count()
    sizes = found.groupBy("stop_id").agg(F.count("*").alias("n"), F.min("n_entries").alias("low"), F.max("n_entries").alias("high"))
    assert sizes.where("n != low OR n != high").count() == 0
    links = jobs.csv_graph_entity_linking(spark, odd_dir).select("source_file", "line_no", F.col("subject").alias("linked"))
    records = found.where("subject IS NULL").join(links, ["source_file", "line_no"])
    subjects = found.where("subject IS NOT NULL").select(F.col("subject").alias("linked"), F.col("stop_id").alias("own"))
    assert records.count() > 0 and records.join(subjects, "linked").where("own != stop_id").count() == 0
