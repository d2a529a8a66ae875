"""Spark queries against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from triplestack import jobs
from triplestack.oracle import FILES, reference_sql


def normalise(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def nulls_last(row):
    return [(v is None, v) for v in row]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(FILES))
def test_query_matches_reference_sql(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("triple_lines", "ontology_lines", "csv_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected_rel = con.sql(reference_sql(name))
    expected = sorted((tuple(normalise(v) for v in row) for row in expected_rel.fetchall()), key=nulls_last)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == list(expected_rel.columns)
    got = sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=nulls_last)
    assert got == expected
