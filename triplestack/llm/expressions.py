"""Helpers for long Spark expressions: values used several times, and query results as literals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often and wherever ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def literal(one_value: DataFrame) -> Column:
    """The only value of a DataFrame as a literal, also usable within higher-order functions.

    It travels with every task, so its size must have a bound.
    """
    spark, name = one_value.sparkSession, f"value_{uuid.uuid4().hex}"
    kind = one_value.schema[0].dataType.simpleString()
    spark.sql(f"DECLARE VARIABLE {name} {kind}")
    spark.sql(f"SET VAR {name} = (SELECT * FROM {{table}})", table=one_value)
    return F.expr(f"system.session.{name}")


def in_buckets(entries: DataFrame, n_buckets: int) -> DataFrame:
    """One row with an array: at each place from 0 the ``value`` of the row with that ``bucket``, or null."""
    every = entries.sparkSession.range(n_buckets).join(entries, F.col("id") == F.col("bucket"), "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "value"))).alias("found")).select(
        F.transform("found", lambda x: x["value"]).alias("found")
    )
