"""Catalog table statements: create, overwrite, append and relocate Parquet tables.

Tables are external Parquet tables in the session catalog (``USING PARQUET
LOCATION``), so no Hive support is needed.  An overwrite writes the new rows
to a fresh folder and then points the table at it with one ``ALTER TABLE ...
SET LOCATION``: readers see the old rows or the new rows, never a mix, the
old files are never read and replaced at once, and a failed write leaves the
table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.functions.names import quote_name


def _quoted_table(name: str) -> str:
    return ".".join(quote_name(p) for p in name.split("."))


DECLARED = "declared_schema"


def table_create(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """Declare a Parquet table at ``location`` unless it exists.  ``schema`` is DDL, e.g. ``id INT, name VARCHAR(64)``.

    The declared schema is also kept as a table property, because a Parquet
    table's schema is read back from its files after a location change and
    would lose ``VARCHAR`` lengths.
    """
    if not location:
        raise ValueError("a location is required: tables own no files of their own")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quoted_table(name)} ({schema}) USING PARQUET LOCATION '{location}' "
        f"TBLPROPERTIES ('{DECLARED}' = '{schema}')"
    )


def _split_ddl(schema: str) -> list[tuple[str, str]]:
    parts, depth, current = [], 0, ""
    for ch in schema:
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    parts.append(current)
    out = []
    for part in parts:
        col, dtype = part.strip().split(None, 1)
        out.append((col.strip("`"), dtype.strip()))
    return out


def table_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(column, declared type) pairs of a table, ``varchar(n)`` kept."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quoted_table(name)}").collect()}
    if DECLARED in props:
        return _split_ddl(props[DECLARED])
    rows = spark.sql(f"DESCRIBE TABLE {_quoted_table(name)}").collect()
    out = []
    for r in rows:
        if not r["col_name"] or r["col_name"].startswith("#"):
            break
        out.append((r["col_name"], r["data_type"]))
    return out


def table_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """(location, type) of a table; type is MANAGED or EXTERNAL."""
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted_table(name)}").collect()}
    return info.get("Location", ""), info.get("Type", "")


def _conform(df: DataFrame, columns: list[tuple[str, str]]) -> list[Column]:
    """Cast rows to the table's types; a value longer than a ``varchar(n)`` fails the job."""
    out = []
    for col_name, dtype in columns:
        c = F.col(quote_name(col_name)) if col_name in df.columns else F.lit(None)
        t = dtype.lower()
        if t.startswith("varchar(") or t.startswith("char("):
            n = int(t[t.index("(") + 1 : -1])
            c = c.cast("string")
            c = F.when(
                F.length(c) > n,
                F.raise_error(F.concat(F.lit(f"value longer than {n} characters for {col_name}: "), c)),
            ).otherwise(c)
            out.append(c.alias(col_name))
        else:
            out.append(c.cast(dtype).alias(col_name))
    return out


def table_overwrite(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Replace all rows of ``name`` with ``df`` in one commit; return the new location.

    The rows are written beside the current location, checked against the
    declared types, and only then does the table switch to them.
    """
    location, kind = table_location(spark, name)
    if kind.upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; overwrite needs an external table")
    new_location = f"{location.rstrip('/')}__{uuid.uuid4().hex[:12]}"
    df.select(*_conform(df, table_columns(spark, name))).write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {_quoted_table(name)} SET LOCATION '{new_location}'")
    spark.sql(f"REFRESH TABLE {_quoted_table(name)}")
    return new_location


def table_append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows that supply some columns; the others are null.  Existing files are untouched."""
    view = f"_append_{uuid.uuid4().hex[:12]}"
    declared = [(c, t) for c, t in table_columns(spark, name) if c in df.columns]
    df.select(*_conform(df, declared)).createOrReplaceTempView(view)
    cols = ", ".join(quote_name(c) for c, _ in declared)
    try:
        spark.sql(f"INSERT INTO {_quoted_table(name)} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def table_set_location(spark: SparkSession, name: str, location: str) -> None:
    """Point an external table at other Parquet files; the old files stay where they are.

    Managed tables are refused: dropping one later would delete the files it
    then points at.
    """
    _, kind = table_location(spark, name)
    if kind.upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; its files belong to the catalog")
    spark.sql(f"ALTER TABLE {_quoted_table(name)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_quoted_table(name)}")
