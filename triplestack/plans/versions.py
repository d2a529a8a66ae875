"""Versions of stored class tables.

Every load and merge writes into folders of its own and leaves
the files of earlier versions alone.  Its last step appends one row to
``root/catalog``, in one file; only then do readers see its tables.  So a stop at any
point leaves the last complete version readable, and each version stays available.
One writer at a time may work on a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplestack.session import child_names, is_complete, path_exists

TABLE_TYPE = (
    "struct<class:string,table_name:string,n_subjects:bigint,properties:array<string>,columns:array<string>,"
    "column_properties:array<string>,path:string>"
)
#: ``parent`` is the version that this one changed, null for a load; ``run`` names the batch.
#: ``state`` lists the layers of the entity state, of which later ones replace rows of earlier ones.
VERSION_SCHEMA = (
    f"version int, parent int, operation string, run string, state array<string>, quarantine string, tables array<{TABLE_TYPE}>"
)


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every complete version of the tables under ``root``, one row each."""
    path = f"{root}/catalog"
    if not path_exists(spark, path):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def find_version(spark: SparkSession, root: str, version: int | None = None) -> Row | None:
    """The given version, or the newest; None if there is none."""
    if not path_exists(spark, f"{root}/catalog"):
        return None
    found = list_versions(spark, root)
    if version is not None:
        found = found.where(F.col("version") == version)
    return found.orderBy(F.desc("version")).first()


def read_catalog(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The class tables of the newest or the given version, one row each."""
    found = find_version(spark, root, version)
    if found is None:
        raise FileNotFoundError(f"{root} has no complete version" if version is None else f"{root} has no version {version}")
    return list_versions(spark, root).where(F.col("version") == found["version"]).select(F.inline("tables"))


def holds_run(spark: SparkSession, root: str, run: str | None) -> bool:
    """Whether the newest version contains the batch named ``run``."""
    return run is not None and run in held_runs(spark, root)


def held_runs(spark: SparkSession, root: str) -> set[str]:
    """The names of the batches that the newest version contains."""
    if not path_exists(spark, f"{root}/catalog"):
        return set()
    known = {r["version"]: r for r in list_versions(spark, root).select("version", "parent", "run").collect()}
    at, held = max(known, default=None), set()
    while at is not None:
        held.add(known[at]["run"])
        at = known[at]["parent"]
    return held - {None}


def run_folder(root: str, before: Row | None, run: str | None) -> str:
    """Where the run that follows version ``before`` keeps its state: the same folder for the same name."""
    return f"{root}/runs/v{_next(before):04d}-{run or uuid.uuid4().hex[:12]}"


def table_folder(run: str) -> str:
    """Where the run with folder ``run`` writes class tables."""
    root, name = run.rsplit("/runs/", 1)
    return f"{root}/tables/{name}"


def _next(before: Row | None) -> int:
    return before["version"] + 1 if before else 1


def stage(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The path of a stage's result under ``folder``: of an attempt that finished, else written now."""
    for name in child_names(spark, folder):
        if is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    write(path)
    return path


def publish(
    spark: SparkSession,
    root: str,
    before: Row | None,
    operation: str,
    state: list[str],
    tables: list[tuple],
    run: str | None = None,
    quarantine: str | None = None,
    parent: int | None = None,
) -> Row:
    """Make a finished run the newest version, after version ``before``, and return its row."""
    row = (_next(before), parent, operation, run, state, quarantine, tables)
    publish_rows(spark, root, [row])
    return find_version(spark, root, row[0])


def publish_rows(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    """Add versions to the catalog, all at once."""
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/catalog")


def roll_back(spark: SparkSession, root: str, version: int) -> Row:
    """Make the tables of an earlier version the newest again, as a version of its own."""
    target = find_version(spark, root, version)
    if target is None:
        raise FileNotFoundError(f"{root} has no version {version}")
    tables = [tuple(t) for t in target["tables"]]
    newest = find_version(spark, root)
    return publish(spark, root, newest, "rollback", target["state"], tables, None, target["quarantine"], version)
