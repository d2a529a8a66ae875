"""Mapping tabular entities onto graph classes: validation, ids and the unified table."""

from __future__ import annotations

import os

from conftest import lines_frame

# Made-up stop entity file and saved mappings.
STOPS = "lat,lon,place\n50.73,7.10,North Gate\n50.74,,\"Market, East\""


def specs(spark, rows):
    return spark.createDataFrame(
        rows,
        "mapping_id bigint, ent string, map_to string, relation string, mappings array<string>, "
        "properties array<string>, key_attribute string, csv_path string, sem_data_path string, dataset string",
    )


def test_every_entity_folder_gives_values(spark, scratch):
    from triplestack import jobs

    # Made-up entity files in two folders.
    lines = lines_frame(spark, "berth\n12", "csv/ferries/a.csv").unionByName(lines_frame(spark, STOPS, "csv/stops/a.csv"))
    lines.write.parquet(f"{scratch}/csv_lines.parquet")
    found = {(r["entity"], r["attribute"]) for r in jobs._entity_values(spark, scratch).collect()}
    assert found == {("csv/ferries/", "berth"), *(("csv/stops/", a) for a in ("lat", "lon", "place"))}
