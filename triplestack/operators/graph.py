"""Core graph operators: facts, subject classes, last values and class schemas.

Ordering rule: statement order ("seq") is ``(source_file, line_no)``, compared
as (string, integer).  "Last" always means greatest seq, never arrival or
shuffle order.

Skew: a single hub subject may hold a large share of all statements.  Every
grouping here is an aggregate with a map-side partial step (``max_by``,
``count``), grouped first by ``(subject, property)`` and only then by
``subject``, so a hot subject is reduced to a few rows before any shuffle.
Only operators whose output is defined as a per-subject list collect values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplestack.functions import terms as T
from triplestack.functions.names import quote_name, quote_text


def seq() -> Column:
    """Statement order: ``(source_file, line_no)``."""
    return F.struct(F.col("source_file"), F.col("line_no"))


def triples_normalize(statements: DataFrame, compat: bool = False) -> DataFrame:
    """Clean every term and mark type assertions (property null).

    IRIs and blank nodes lose ``<``, ``>`` and then ``http://``.  A literal's
    quoted text is unchanged and only its datatype suffix is cleaned, unless
    ``compat`` asks for the legacy rule of cleaning whole tokens.  Extra input
    columns are kept; ``raw_object`` keeps the object as written.
    """
    obj = T.clean_iri(F.col("object")) if compat else T.clean_object(F.col("object"))
    return statements.withColumn("raw_object", F.col("object")).select(
        *[c for c in statements.columns if c not in ("subject", "property", "object")],
        T.clean_iri(F.col("subject")).alias("subject"),
        T.clean_property(F.col("property")).alias("property"),
        obj.alias("object"),
        "raw_object",
    )


def type_assertions(facts: DataFrame) -> DataFrame:
    """Class memberships: ``(source_file, line_no, subject, class)``."""
    return facts.where(F.col("property").isNull()).select(
        "source_file", "line_no", "subject", F.col("object").alias("class")
    )


def data_statements(facts: DataFrame) -> DataFrame:
    """Facts whose property is not a type assertion."""
    return facts.where(F.col("property").isNotNull())


def subject_groups(facts: DataFrame) -> DataFrame:
    """All statements about each subject as ``property=object`` strings in seq order.

    A type assertion's property part is empty.  The list is the requested
    output, so a hub subject's row is as long as its statement count.
    """
    pair = F.concat(F.coalesce(F.col("property"), F.lit("")), F.lit("="), F.col("object"))
    return facts.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.array_sort(F.collect_list(F.struct(seq().alias("seq"), pair.alias("pair")))).alias("_p"),
    ).select("subject", "n_pairs", F.col("_p.pair").alias("pairs"))


def subject_pairs(facts: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Every statement of each subject with its 1-based ordinal in file order, one row each.

    The long form of :func:`subject_groups`, bounded per row.  Ordinals come
    in two levels so that no task holds all of a hub subject's statements:
    statement counts per subject and block of ``block_size`` line numbers are
    summed over the subject's earlier blocks (one row per block), and each
    statement adds its row number within its block.
    ``facts`` should hold each line once.
    """
    key = ["subject", "source_file", "_block"]
    blocked = facts.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_size)))
    per_block = blocked.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("subject").orderBy("source_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy(key).orderBy("line_no")
    numbered = blocked.select(*key, "property", "object", F.row_number().over(in_block).alias("_r"))
    return numbered.join(offsets, key).select(
        "subject", (F.col("_offset") + F.col("_r")).cast("bigint").alias("ordinal"), "property", "object"
    )


def last_statements(facts: DataFrame, with_types: bool = False, with_counts: bool = True) -> DataFrame:
    """Reduce facts to one row per ``(subject, property)``.

    Columns: ``subject``, ``property`` (null = the type group), ``object`` (the
    last one), ``seq`` (its position), ``n_values`` (statement count) and, with
    ``with_types``, ``types``: the type group's objects in seq order.  Counts
    are only exact if copies of a line were removed first; the graph load
    skips them (``with_counts=False``) because last values are unaffected.
    """
    aggs = [
        F.max_by(F.col("object"), seq()).alias("object"),
        F.max(seq()).alias("seq"),
    ]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_values"))
    if with_types:
        # A set of (position, class): copies of a line collapse, repeats on other lines stay.
        typed = F.when(F.col("property").isNull(), F.struct(seq().alias("seq"), F.col("object").alias("o")))
        aggs.append(F.array_sort(F.collect_set(typed)).alias("_types"))
    out = facts.groupBy("subject", "property").agg(*aggs)
    if with_types:
        out = out.withColumn("types", F.col("_types.o")).drop("_types")
    return out


def entities(last: DataFrame, on_untyped: str = "keep", keep_seq: bool = False) -> DataFrame:
    """One row per subject: ``subject, class, class_seq, props, n_props``.

    ``class`` is the last type, or ``untyped``; ``on_untyped`` may also be
    ``"drop"`` or ``"error"``.  ``props`` maps each data property to its last
    object, or with ``keep_seq`` to ``struct(object, seq)`` so that later
    statements can be merged in.  If ``last`` carries ``types``, the result has
    ``types`` too.  The input is already one row per (subject, property), so
    each subject's group holds only its distinct properties.
    """
    is_type = F.col("property").isNull()
    has_types = "types" in last.columns
    value = F.struct(F.col("object"), F.col("seq")) if keep_seq else F.col("object")
    aggs = [
        F.first(F.when(is_type, F.col("object")), ignorenulls=True).alias("_class"),
        F.max(F.when(is_type, F.col("seq"))).alias("class_seq"),
        F.map_from_entries(
            F.collect_list(F.when(~is_type, F.struct(F.col("property"), value)))
        ).alias("props"),
        F.count(F.col("property")).alias("n_props"),
    ]
    if has_types:
        aggs.append(F.first(F.when(is_type, F.col("types")), ignorenulls=True).alias("_types"))
    out = last.groupBy("subject").agg(*aggs).withColumn(
        "class", F.coalesce(F.col("_class"), F.lit(T.UNTYPED))
    )
    if has_types:
        out = out.withColumn("types", F.coalesce(F.col("_types"), F.array().cast("array<string>")))
    return with_untyped_rule(out, F.col("_class").isNotNull(), on_untyped).drop("_class", "_types")


def with_untyped_rule(ents: DataFrame, typed: Column, on_untyped: str) -> DataFrame:
    """Keep, leave out (``"drop"``) or refuse (``"error"``) the subjects that are not ``typed``."""
    if on_untyped == "keep":
        return ents
    if on_untyped == "drop":
        return ents.where(typed)
    if on_untyped != "error":
        raise ValueError("on_untyped must be 'keep', 'drop' or 'error'")
    failure = F.raise_error(F.concat(F.lit("subject without a type: "), F.col("subject")))
    return ents.where(F.when(~typed, failure.cast("boolean")).otherwise(F.lit(True)))


def subject_class(facts: DataFrame) -> DataFrame:
    """Each subject's class (its last type, or untyped), all its types and property count.

    Copies of a line change none of these, so ``facts`` need not be deduplicated.
    """
    ent = entities(last_statements(facts, with_types=True, with_counts=False))
    return ent.select("subject", "class", "types", "n_props")


def class_list(ents: DataFrame) -> DataFrame:
    """Distinct chosen classes and how many subjects each holds."""
    return ents.groupBy("class").agg(F.count(F.lit(1)).alias("n_subjects"))


def class_properties(ents: DataFrame) -> DataFrame:
    """Each class's schema: properties its members use, with member counts."""
    return (
        ents.select("class", F.explode(F.map_keys("props")).alias("property"))
        .groupBy("class", "property")
        .agg(F.count(F.lit(1)).alias("n_subjects"))
    )


def property_last_value(last: DataFrame) -> DataFrame:
    """Each subject's data property reduced to its last value, with the statement count."""
    return last.where(F.col("property").isNotNull()).select("subject", "property", "object", "n_values")


def class_members(ents: DataFrame, cls: str) -> DataFrame:
    """(subject, property, object) rows of the subjects whose chosen class is ``cls``.

    A member without data statements gives one row with null property and object.
    """
    return ents.where(F.col("class") == F.lit(cls)).select(
        "subject", F.explode_outer("props").alias("property", "object")
    )


def subject_property_count(statements: DataFrame) -> DataFrame:
    """Statements per raw subject term, with and without type assertions."""
    return statements.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count(F.when(F.col("property") != F.lit(T.RDF_TYPE), F.lit(1))).alias("n_data"),
    )


def provenance(value: Column, dataset: str | None) -> Column:
    """Tag a value with ``dataset:``; null stays null.  ``dataset=None`` leaves it."""
    if dataset is None:
        return value
    return F.concat(F.lit(dataset + ":"), value)


def types_set_aside(dataset: str | None) -> Column:
    """A subject's types besides its class, sorted, from its map of ``types``."""
    others = F.array_sort(F.filter(F.map_keys("types"), lambda x: x != F.col("class")))
    return F.transform(others, lambda x: provenance(x, dataset))


def class_table(
    ents: DataFrame,
    columns: list[tuple[str, str]],
    dataset: str | None = "ds",
    missing: str | None = "",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Pivot a class's subjects into the wide table: ``id`` then one column per property.

    ``columns`` lists ``(property, column_name)`` in table order.  Cells bind
    by name: each is the property's last value with the dataset prefix, or
    ``missing`` when the subject lacks it.  A single projection; no shuffle.
    ``props`` may map to plain objects or to ``struct(object, seq)``.  ``extra`` columns
    of the entities come last.  Cells are written as SQL text, which Spark reads many
    times faster than as many column objects.
    """
    field = ".object" if isinstance(ents.schema["props"].dataType.valueType, StructType) else ""

    def cell(prop: str) -> Column:
        value = f"props[{quote_text(prop)}]{field}"
        if dataset is not None:
            value = f"concat({quote_text(dataset + ':')}, {value})"
        return F.expr(value if missing is None else f"coalesce({value}, {quote_text(missing)})")

    return ents.select(
        provenance(F.col("subject"), dataset).alias("id"), *[cell(p).alias(name) for p, name in columns], *extra
    )


def table_cells(table: DataFrame, key: str = "id") -> DataFrame:
    """Long form of a wide table: one ``(id, column, value)`` row per non-key cell."""
    value_cols = [c for c in table.columns if c != key]
    if not value_cols:
        return table.select(
            F.col(key).alias("id"), F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value")
        ).where(F.lit(False))
    return table.select(
        F.col(key).alias("id"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(quote_name(c)).cast("string").alias("value")) for c in value_cols])
        ).alias("_c"),
    ).select("id", "_c.column", "_c.value")
