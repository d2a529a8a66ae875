"""Graph profiling: duplicates, typing, literal kinds, links and class-table quality.

Joins on subject always come after a per-(subject, property) aggregation, so a
hub subject contributes a handful of rows to the join, not its statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.functions.names import quote_name
from triplestack.operators import graph as G

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def duplicate_triples(statements: DataFrame) -> DataFrame:
    """Raw statements found on two or more distinct lines, with line and file counts."""
    return (
        statements.groupBy("subject", "property", "object")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("source_file").alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def untyped_subjects(facts: DataFrame) -> DataFrame:
    """Subjects with no type assertion, their statement count and last label."""
    is_label = F.col("property") == F.lit(T.LABEL)
    return (
        facts.groupBy("subject")
        .agg(
            F.count(F.lit(1)).alias("n_statements"),
            F.count(F.when(F.col("property").isNull(), F.lit(1))).alias("_n_types"),
            F.max_by(F.col("object"), F.when(is_label, G.seq())).alias("label"),
        )
        .where(F.col("_n_types") == 0)
        .drop("_n_types")
    )


def multi_typed_subjects(subject_classes: DataFrame) -> DataFrame:
    """Subjects with two or more distinct types: chosen class and the types set aside."""
    distinct_types = F.array_distinct("types")
    return subject_classes.where(F.size(distinct_types) >= 2).select(
        "subject",
        "class",
        F.size(distinct_types).cast("bigint").alias("n_types"),
        F.array_sort(F.array_except(distinct_types, F.array(F.col("class")))).alias("other_types"),
    )


def class_cooccurrence(facts: DataFrame) -> DataFrame:
    """Pairs of distinct types asserted for the same subject, with subject counts.

    Each subject's distinct type set is small; pairs are formed inside that
    array, never by a join.
    """
    sets = (
        G.type_assertions(facts)
        .groupBy("subject")
        .agg(F.array_sort(F.collect_set("class")).alias("t"))
        .where(F.size("t") >= 2)
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("t"),
                    lambda a: F.transform(
                        F.filter(F.col("t"), lambda b: b > a), lambda b: F.struct(a.alias("class_a"), b.alias("class_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.class_a").alias("class_a"), F.col("p.class_b").alias("class_b")).agg(
        F.count(F.lit(1)).alias("n_subjects")
    )


def literal_kind_profile(statements: DataFrame) -> DataFrame:
    """Per cleaned property: kind of raw object and cleaned datatype, with counts."""
    data = statements.where(F.col("property") != F.lit(T.RDF_TYPE))
    kind = T.object_kind(F.col("object"))
    return (
        data.select(
            T.clean_iri(F.col("property")).alias("property"),
            kind.alias("kind"),
            F.coalesce(T.datatype_iri(F.col("object")), F.lit("")).alias("datatype"),
            "subject",
        )
        .groupBy("property", "kind", "datatype")
        .agg(F.count(F.lit(1)).alias("n_statements"), F.countDistinct("subject").alias("n_subjects"))
    )


def language_tag_counts(statements: DataFrame) -> DataFrame:
    """Language-tagged literals per cleaned property and lower-cased tag."""
    tag = T.language_tag(F.col("object"))
    return (
        statements.where((F.col("property") != F.lit(T.RDF_TYPE)) & tag.isNotNull())
        .select(
            T.clean_iri(F.col("property")).alias("property"),
            F.lower(tag).alias("lang"),
            "subject",
        )
        .groupBy("property", "lang")
        .agg(F.count(F.lit(1)).alias("n_statements"), F.countDistinct("subject").alias("n_subjects"))
    )


def link_statements(facts: DataFrame) -> DataFrame:
    """Data statements whose raw object is an IRI or blank node."""
    return G.data_statements(facts).where(T.is_resource(F.col("raw_object")))


def link_targets(facts: DataFrame) -> DataFrame:
    """Per cleaned link target: statements and distinct subjects pointing at it."""
    return link_statements(facts).groupBy(F.col("object")).agg(
        F.count(F.lit(1)).alias("n_links"), F.countDistinct("subject").alias("n_subjects")
    )


def dangling_links(facts: DataFrame) -> DataFrame:
    """Link targets never described as a subject.

    Targets are aggregated first (one row each), then anti-joined with the
    distinct subjects, so a popular target adds no skew to the join.
    """
    subjects = facts.select(F.col("subject").alias("object")).distinct()
    return link_targets(facts).join(subjects, "object", "left_anti")


def top_linked_resources(facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most linked-to resources, ties broken by code point; planned as a top-k."""
    counts = link_statements(facts).groupBy("object").agg(F.count(F.lit(1)).alias("n_links"))
    top = counts.orderBy(F.col("n_links").desc(), F.col("object").asc()).limit(n)
    order = Window.orderBy(F.col("n_links").desc(), F.col("object").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "object", "n_links")


def class_link_summary(facts: DataFrame, ents: DataFrame) -> DataFrame:
    """Links by (source class, property, target class), to subjects only.

    Statements are first reduced to distinct (subject, property, object) with
    a count, then joined to the target's and the source's class.  A hot key on
    either side is split by adaptive skew-join handling.
    """
    links = (
        G.data_statements(facts)
        .groupBy("subject", "property", "object")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    classes = ents.select("subject", "class")
    to_subjects = links.join(
        classes.select(F.col("subject").alias("object"), F.col("class").alias("target_class")), "object"
    )
    with_source = to_subjects.join(classes.withColumnRenamed("class", "source_class"), "subject")
    return with_source.groupBy("source_class", "property", "target_class").agg(
        F.sum("n").alias("n_links"), F.countDistinct("subject").alias("n_sources")
    )


def label_search(statements: DataFrame, ents: DataFrame, word: str = "gate") -> DataFrame:
    """Label statements whose literal text contains ``word`` in any case, with the subject's class."""
    text = T.literal_text(F.col("object"))
    hits = statements.where(
        (F.col("property") == F.lit(T.RDFS_LABEL))
        & F.col("object").startswith('"')
        & F.lower(text).contains(word.lower())
    ).select("source_file", "line_no", T.clean_iri(F.col("subject")).alias("subject"), F.col("object").alias("label"))
    return hits.join(ents.select("subject", "class"), "subject", "left").select(
        "source_file", "line_no", "subject", "label", "class"
    )


def class_property_values(ents: DataFrame) -> DataFrame:
    """Exploded entities: ``(class, subject, property, object)`` for every last value."""
    return ents.select("class", "subject", F.explode("props").alias("property", "object"))


def property_fill_rates(ents: DataFrame) -> DataFrame:
    """Share of each class's subjects that have each property of its schema."""
    members = G.class_list(ents).withColumnRenamed("n_subjects", "n_members")
    filled = G.class_properties(ents).withColumnRenamed("n_subjects", "n_filled")
    return filled.join(members, "class").select(
        "class",
        "property",
        "n_members",
        "n_filled",
        F.try_divide(F.col("n_filled"), F.col("n_members")).alias("fill_rate"),
    )


def multi_valued_properties(facts: DataFrame, ents: DataFrame) -> DataFrame:
    """(class, property) where subjects hold several distinct values: subjects and values dropped."""
    per_subject = (
        G.data_statements(facts)
        .groupBy("subject", "property")
        .agg(F.countDistinct("object").alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )
    return (
        per_subject.join(ents.select("subject", "class"), "subject")
        .groupBy("class", "property")
        .agg(F.count(F.lit(1)).alias("n_subjects"), F.sum(F.col("n_distinct") - 1).alias("n_dropped"))
    )


NUMERIC_TYPES = ("int", "integer", "long", "decimal")


def numeric_property_stats(ents: DataFrame) -> DataFrame:
    """Numeric typed last values per (class, property): valid count, bad count, min/max/avg."""
    values = class_property_values(ents)
    local = T.xsd_local_name(T.cleaned_datatype(F.col("object")))
    text = T.cleaned_text(F.col("object"))
    valid = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    numeric = values.where(local.isin(*NUMERIC_TYPES)).select(
        "class", "property", valid.alias("valid"), F.when(valid, text.try_cast("double")).alias("v")
    )
    return numeric.groupBy("class", "property").agg(
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_values"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_bad"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("avg_value"),
    )


def stop_density_grid(ents: DataFrame, classes: list[str], lat: str, lon: str, places: int = 1) -> DataFrame:
    """Subjects of ``classes`` per grid cell of their last coordinates, rounded down to decimal ``places``.

    Both coordinates must be literals whose quoted text is a decimal number.  Cells are
    worked out on its digits, however many there are.
    """
    lat_text = T.cleaned_text(F.col("props").getItem(lat))
    lon_text = T.cleaned_text(F.col("props").getItem(lon))
    ok = lat_text.rlike(DECIMAL_TEXT) & lon_text.rlike(DECIMAL_TEXT)
    return (
        ents.where(F.col("class").isin(*classes) & ok)
        .select("class", decimal_floor(lat_text, places).alias("lat_cell"), decimal_floor(lon_text, places).alias("lon_cell"))
        .where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
        .groupBy("class", "lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("n_stops"))
    )


def decimal_floor(text: Column, places: int) -> Column:
    """Decimal text times ten to the power of ``places``, rounded down; null if that is no int."""
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.rpad(F.substring(fraction, 1, places), places, "0")).try_cast("int")
    rest = F.substring(fraction, places + 1, 1_000_000_000).rlike("[1-9]")
    return F.when(text.startswith("-"), -digits - rest.cast("int")).otherwise(digits)


SPARK_TYPES = {
    "int": "int",
    "gYear": "int",
    "integer": "bigint",
    "long": "bigint",
    "decimal": "decimal(38,10)",
    "boolean": "boolean",
    "date": "date",
}


def column_type_inference(ents: DataFrame, column_names: DataFrame) -> DataFrame:
    """Propose a typed column per class-table column from the datatypes of its last values.

    ``column_names`` is the (class, property, column_name) table.
    """
    values = class_property_values(ents)
    local = T.xsd_local_name(T.cleaned_datatype(F.col("object")))
    stats = values.select("class", "property", local.alias("dt")).groupBy("class", "property").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count("dt").alias("_n_typed"),
        F.countDistinct("dt").alias("_n_dt"),
        F.first("dt", ignorenulls=True).alias("_dt"),
    )
    datatype = F.when((F.col("_n_typed") == F.col("n_values")) & (F.col("_n_dt") == 1), F.col("_dt"))
    mapping = F.create_map(*[x for k, v in SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return (
        stats.withColumn("datatype", datatype)
        .join(column_names.select("class", "property", "column_name"), ["class", "property"])
        .select(
            "class",
            "column_name",
            "n_values",
            "datatype",
            F.coalesce(F.try_element_at(mapping, F.col("datatype")), F.lit("string")).alias("spark_type"),
        )
    )


def class_table_stats(catalog: DataFrame, ents: DataFrame) -> DataFrame:
    """Rows, columns and empty cells of every class table, from its catalog and one pass over the entity state.

    A cell is empty where a subject lacks the column's property.
    """
    filled = ents.groupBy("class").agg(F.sum("n_props").alias("n_filled"))
    n_columns = F.size("columns")
    cells = F.col("n_rows") * (F.col("n_columns") - 1)
    tables = catalog.select("class", "table_name", F.col("n_subjects").alias("n_rows"), n_columns.alias("n_columns"))
    counted = tables.join(filled, "class", "left").withColumn("n_empty", cells - F.coalesce("n_filled", F.lit(0)))
    ratio = F.when(F.col("n_columns") > 1, 1 - F.try_divide(F.col("n_empty"), cells)).cast("double")
    return counted.select("class", "table_name", "n_rows", "n_columns", "n_empty", ratio.alias("fill_ratio"))
