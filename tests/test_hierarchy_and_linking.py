"""Classes by hierarchy, tables over a hierarchy, and links by coordinates and name."""

from __future__ import annotations

import os
from decimal import Decimal
from pyspark.sql import functions as F
from triplestack.operators.linking import link_places
from triplestack.plans.hierarchy import superclass_table
from triplestack.plans.versions import find_version

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
# Made-up graph: s1 is a Stop and then a Place, s2 only a Place; Hut has a name of its own case.
FIRST = f"""<http://e/s1> {TYPE} <http://e/Stop> .
<http://e/s1> {TYPE} <http://e/Place> .
<http://e/s1> <http://e/name> "one" .
<http://e/s2> {TYPE} <http://e/Place> .
<http://e/s2> <http://e/Name> "two" .
<http://e/s2> <http://e/name> "zwei" .
<http://e/s3> {TYPE} <http://e/Hut> .
<http://e/s3> <is_also_of_type> "x" .
<http://e/s4> <http://e/name> "none" ."""
SECOND = f"""<http://e/s2> {TYPE} <http://e/Stop> .
<http://e/s2> {TYPE} <http://e/Thing> ."""


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_links_need_near_coordinates_and_names(spark):
    # Made-up stops.
    records = [
        ("s", 2, " north GAET", "50.7305", "7.1000"), ("s", 3, "North Gate", "50.73050000000000000001", "7.1"),
        ("s", 4, "Nrth Gat", "50.7300", "7.0995"), ("s", 5, "Nrth Gt", "50.73", "7.1"), ("s", 6, None, "50.73", "7.1"),
        ("s", 7, "North Gate", None, "7.1"), ("s", 8, "North Gate", "x", "7.1"), ("s", 9, " north GAET", "50.7305", "7.1000"),
        ("s", 10, 'The "Mill" é', "-0.0002", "0.0002"),
    ]
    subjects = [
        ("a", "50.7300", "7.1000", ["Other", "North Gate"]), ("b", "50.7310", "7.1000", ["North Gate"]),
        ("c", "53", "9", ["North Gate"]), ("d", "0.0003", "-0.0003", [r"The \"Mill\" \u00E9"]), ("e", None, "7.1", ["North Gate"]),
    ]
    found = link_places(
        spark.createDataFrame(records * 2, "source_file string, line_no long, place string, lat string, lon string").distinct(),
        spark.createDataFrame(subjects, "subject string, lat string, lon string, labels array<string>"),
    )
    assert rows(found.select("line_no", "subject", "name_edits")) == [
        (2, "a", 2), (2, "b", 2), (3, "b", 0), (4, "a", 2), (9, "a", 2), (9, "b", 2), (10, "d", 0),
    ]


def test_links_equal_brute_force(spark, odd_dir):
    from triplestack import jobs

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    def name(text):
        return text.lower().replace(" ", "").replace("\t", "").replace('\\"', '"')

    lines = jobs.csv_lines(spark, odd_dir).unionByName(jobs.table(spark, odd_dir, "stop_survey_lines"))
    from triplestack.sources.tabular import csv_scan

    records = csv_scan(lines, "csv/stops/", jobs.STOP_COLUMNS).unionByName(csv_scan(lines, "csv/stop-surveys/", jobs.STOP_COLUMNS))
    last = {(r["subject"], r["property"]): r["object"] for r in jobs.property_last_value(spark, odd_dir).collect()}
    labels: dict[str, set] = {}
    for r in jobs.triples_normalize(spark, odd_dir).where("property LIKE '%rdf-schema#label'").collect():
        labels.setdefault(r["subject"], set()).add(name(r["object"][1 : r["object"].rindex('"')]))
    stops = []
    for r in jobs.subject_class(spark, odd_dir).where(F.col("class") == jobs.BUS_STOP).collect():
        values = [last.get((r["subject"], f"geo.example.org/ont/{c}"), "").split('"') for c in ("lat", "lon")]
        if all(len(v) > 1 for v in values):
            stops.append((r["subject"], Decimal(values[0][1]), Decimal(values[1][1])))
    want = []
    for r in records.where("place IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").collect():
        for subject, lat, lon in stops:
            if max(abs(Decimal(r["lat"]) - lat), abs(Decimal(r["lon"]) - lon)) <= Decimal("0.0005"):
                least = min((edits(name(r["place"]), label) for label in labels.get(subject, ())), default=9)
                if least <= 2:
                    want.append((r["source_file"], r["line_no"], r["place"], subject, least))
    assert len(want) > 20
    assert rows(jobs.csv_graph_entity_linking(spark, odd_dir)) == sorted(want)
