"""Storage names for classes and columns, and short names for mapping targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash8(text: Column) -> Column:
    """First 8 lower-case hex digits of the SHA-256 of the text's UTF-8 bytes."""
    return F.substring(F.sha2(text, 256), 1, 8)


def table_name_base(cls: Column) -> tuple[Column, Column]:
    """Path-safe base name of a class and whether making it safe changed it.

    ``/`` becomes ``__`` and ``-`` becomes ``@``; then every character outside
    ``[A-Za-z0-9_.@#]`` becomes ``_``.
    """
    step1 = F.replace(F.replace(cls, F.lit("/"), F.lit("__")), F.lit("-"), F.lit("@"))
    step2 = F.regexp_replace(step1, r"[^A-Za-z0-9_.@#]", "_")
    return step2, step2 != step1


def with_table_names(classes: DataFrame, class_col: str = "class", within: Sequence[str] = ()) -> DataFrame:
    """Add ``table_name``: a unique, path-safe storage name for each distinct class.

    A name that had to be made safe, or that equals another class's name
    ignoring case, gets ``_`` plus :func:`hash8` of the class.  ``classes``
    holds one row per class; it is small (one row per class, not per subject).
    Sets of classes that differ in the columns ``within`` are named apart.
    """
    base, changed = table_name_base(F.col(class_col))
    by_lower = Window.partitionBy(*within, F.lower(F.col("_base")))
    return (
        classes.withColumn("_base", base)
        .withColumn("_changed", changed)
        .withColumn("_clash", F.count(F.lit(1)).over(by_lower) > 1)
        .withColumn(
            "table_name",
            F.when(
                F.col("_changed") | F.col("_clash"),
                F.concat(F.col("_base"), F.lit("_"), hash8(F.col(class_col))),
            ).otherwise(F.col("_base")),
        )
        .drop("_base", "_changed", "_clash")
    )


def with_column_names(vocabulary: DataFrame, reserved: Sequence[str] = ("id",), within: Sequence[str] = ()) -> DataFrame:
    """Add ``column_name`` and ``position`` to (class, property) rows.

    The column is the cleaned property.  It gets ``_`` plus :func:`hash8` of the
    property when it equals one of ``reserved`` ignoring case, or equals another property of
    the same class ignoring case (then all of them do).  ``id`` is position 1;
    property columns follow in ascending code-point order of the name.  Vocabularies
    that differ in the columns ``within`` are named apart.
    """
    same_lower = Window.partitionBy(*within, "class", F.lower(F.col("property")))
    in_class = Window.partitionBy(*within, "class").orderBy("column_name")
    needs_suffix = F.lower(F.col("property")).isin([name.lower() for name in reserved]) | (
        F.count(F.lit(1)).over(same_lower) > 1
    )
    return vocabulary.withColumn(
        "column_name",
        F.when(needs_suffix, F.concat(F.col("property"), F.lit("_"), hash8(F.col("property"))))
        .otherwise(F.col("property")),
    ).withColumn("position", (F.row_number().over(in_class) + 1).cast("int"))


def short_name(dataset: str, iri: Column) -> Column:
    """``dataset:lastSegment`` of a cleaned IRI, trailing ``/`` removed first."""
    trimmed = F.regexp_replace(iri, "/+$", "")
    return F.concat(F.lit(dataset + ":"), F.substring_index(trimmed, "/", -1))


def quote_name(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` / SQL references."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A string literal for SQL text, where ``$`` could start a variable."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"
