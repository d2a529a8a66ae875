"""Table statements: create, overwrite in one commit, partial append, relocation."""

from __future__ import annotations

import os
import uuid

import pytest

from triplestack.plans import tables as TS


@pytest.fixture()
def table(spark, scratch):
    db = "t_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    name = f"{db}.test"
    TS.table_create(spark, name, "id INT, name VARCHAR(64)", os.path.join(scratch, "test"))
    return name


def rows(spark, name):
    return sorted((r["id"], r["name"]) for r in spark.table(name).collect())


def test_overwrite_append_and_relocate(spark, scratch, table):
    TS.table_overwrite(spark, table, spark.createDataFrame([(10, "a"), (125, "b")], "id int, name string"))
    assert rows(spark, table) == [(10, "a"), (125, "b")]
    TS.table_append(spark, table, spark.createDataFrame([(7,)], "id int"))
    assert rows(spark, table) == [(7, None), (10, "a"), (125, "b")]
    elsewhere = os.path.join(scratch, "elsewhere")
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(elsewhere)
    old_location, _ = TS.table_location(spark, table)
    TS.table_set_location(spark, table, elsewhere)
    assert rows(spark, table) == [(1, "x")]
    assert os.listdir(old_location.replace("file:", ""))


def test_too_long_name_fails_and_leaves_table_unchanged(spark, table):
    TS.table_overwrite(spark, table, spark.createDataFrame([(1, "ok")], "id int, name string"))
    with pytest.raises(Exception):
        TS.table_overwrite(spark, table, spark.createDataFrame([(2, "x" * 65)], "id int, name string"))
    assert rows(spark, table) == [(1, "ok")]


def test_managed_tables_are_not_relocated(spark, scratch):
    name = "managed_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE TABLE {name} (id INT) USING PARQUET")
    try:
        with pytest.raises(ValueError):
            TS.table_set_location(spark, name, os.path.join(scratch, "x"))
    finally:
        spark.sql(f"DROP TABLE {name}")
