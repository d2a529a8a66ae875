"""SQL over stored tables, and bounded previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame under its view name, then run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def table_preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (``n=0`` keeps only the schema).

    With ``order_by`` the rows are the first in that order (code-point order
    for strings), planned as a top-k: each task keeps ``n`` rows, so no full
    sort or shuffle of the table happens.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    ordered = df.orderBy(*[F.col(c).asc() for c in order_by]) if order_by else df
    return ordered.limit(n)
