"""Graph load: N-Triples lines to one stored wide Parquet table per class.

Layout under ``root``::

    root/catalog/                  one row per complete version: its class list,
                                   schemas and table paths -- written last
    root/tables/<run>/             one wide table per class; the catalog has its path
    root/runs/<run>/quarantine/    malformed lines, with file and line number
    root/runs/<run>/state/         one row per subject, partitioned by class key
                                   (class, last position of every type, last value
                                   and position of every property)

Jobs, in order: quarantine scan, alongside the others; the entity build (scan, two partial
aggregations, write); one small job for the class list and schemas (only
names and counts reach the driver); then one projection-and-write for all classes
with the same columns, submitted from a thread pool; then the version's row.  Every stage is a
written table in the shared folder, so a named run that was stopped continues
after its last complete stage and lineage never spans the whole load.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from triplestack.functions import terms as T
from triplestack.functions.names import quote_name, quote_text, with_column_names, with_table_names
from triplestack.operators import graph as G
from triplestack.plans.versions import (
    TABLE_TYPE,
    find_version,
    holds_run,
    publish,
    read_catalog,
    run_folder,
    stage,
    table_folder,
)
from triplestack.sources.triples import malformed_lines, triples_scan, triples_scan_compat

@dataclass(frozen=True)
class ClassSchema:
    """A class's stored table: its name, size and ``(property, column)`` list."""

    cls: str
    table_name: str
    n_subjects: int
    columns: tuple[tuple[str, str], ...]


def class_key(cls):
    """Partition key of a class in the entity stage (16 hex digits of SHA-256)."""
    return F.substring(F.sha2(cls, 256), 1, 16)


def class_key_of(cls: str) -> str:
    """:func:`class_key` of a class name, computed on the driver."""
    return hashlib.sha256(cls.encode("utf-8")).hexdigest()[:16]


def build_facts(lines: DataFrame, compat: bool = False, on_malformed: str = "drop", delimiter: str = " ") -> DataFrame:
    """Cleaned statements of a line table, as the loader reads them.

    Copies of a line are not removed: every later step keeps last values,
    which copies cannot change.
    """
    if compat:
        statements = triples_scan_compat(lines, delimiter=delimiter, dedupe=False)
    else:
        statements = triples_scan(lines, on_malformed=on_malformed, dedupe=False)
    return G.triples_normalize(statements.select(*G_COLUMNS), compat=compat)


G_COLUMNS = ["source_file", "line_no", "subject", "property", "object"]


def last_statements(facts: DataFrame, position: Column | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """The last statement of each (subject, property) and of each (subject, ``type``).

    ``type`` is null for data statements.  ``position`` is the statements' order, by
    default their file and line.  Repeats change nothing.  ``keys`` are columns to group by, too.
    """
    seq = G.seq() if position is None else position
    kind = F.when(F.col("property").isNull(), F.col("object")).alias("type")
    return facts.groupBy(*keys, "subject", "property", kind).agg(F.max_by("object", seq).alias("object"), F.max(seq).alias("seq"))


def entity_state(facts: DataFrame, on_untyped: str = "keep", ancestors: DataFrame | None = None) -> DataFrame:
    """One row per subject, ready to stage: see :func:`stage_entities`."""
    return stage_entities(last_statements(facts), on_untyped, ancestors)


def stage_entities(
    last: DataFrame, on_untyped: str = "keep", ancestors: DataFrame | None = None, keys: tuple[str, ...] = ("subject",)
) -> DataFrame:
    """One row per subject (or per ``keys``) from its :func:`last_statements`, with its class and class key.

    The class is the type stated last.  With ``ancestors`` (class, ancestor), types that
    are ancestors of another of the subject's types don't count; the table must be of
    the size of an ontology.
    """
    covered = F.array().cast("array<string>")
    if ancestors is not None:
        above = ancestors.groupBy(F.col("class").alias("_type")).agg(F.collect_set("ancestor").alias("_above"))
        # Data statements have no type; a key that no class has spreads them over all tasks.
        spread = F.coalesce("type", F.concat(F.lit("\n"), "subject"))
        last = last.join(above, spread == F.col("_type"), "left")
        covered = F.flatten(F.collect_list("_above"))
    kinds = F.collect_list(F.when(F.col("type").isNotNull(), F.struct("type", "seq")))
    values = F.collect_list(F.when(F.col("property").isNotNull(), F.struct("property", F.struct("object", "seq"))))
    ents = last.groupBy(*keys).agg(
        F.map_from_entries(kinds).alias("types"), F.map_from_entries(values).alias("props"),
        F.count("property").alias("n_props"), covered.alias("_covered"),
    )
    counting = F.filter(F.map_entries("types"), lambda e: ~F.array_contains("_covered", e["key"]))
    latest = F.array_max(F.transform(counting, lambda e: F.struct(e["value"], e["key"])))["key"]
    classed = ents.withColumn("class", F.coalesce(latest, F.lit(T.UNTYPED))).drop("_covered")
    return with_class_key(G.with_untyped_rule(classed, F.size("types") > 0, on_untyped))


def with_class_key(ents: DataFrame) -> DataFrame:
    """Add the class's partition key; subjects that are no more, whose class is null, have the key ``none``."""
    return ents.withColumn("class_key", F.coalesce(class_key(F.col("class")), F.lit("none")))


def write_entities(ents: DataFrame, path: str, keys: tuple[str, ...] = ("class_key",)) -> None:
    """Stage entities, partitioned by class key so each class table reads only its own files.

    Small classes share tasks and have one file each; adaptive execution splits large ones by size.
    Without ``keys``, for a state that no class table is made from, rows are written where they are.
    """
    if not keys:
        return ents.write.parquet(path)
    ents.hint("rebalance", *map(F.col, keys)).write.partitionBy(*keys).parquet(path)


SEQ_TYPE = "struct<source_file:string,line_no:bigint>"
STATE_SCHEMA = (
    f"subject string, types map<string,{SEQ_TYPE}>, props map<string,struct<object:string,seq:{SEQ_TYPE}>>, "
    "n_props bigint, class string, class_key string"
)


def read_entities(spark: SparkSession, layers: list[str], subjects: DataFrame | None = None) -> DataFrame:
    """Open a staged entity state: each subject's row in the last of the layers that has one.

    The subjects of layers that follow a large one are few, so that Spark broadcasts them.
    With ``subjects``, only their rows are looked up, and each layer is read once.
    """
    if subjects is not None:
        parts = [
            spark.read.schema(STATE_SCHEMA).parquet(path).join(subjects, "subject", "left_semi").withColumn("_layer", F.lit(n))
            for n, path in enumerate(layers)
        ]
        rows = reduce(DataFrame.unionByName, parts)
        row = F.struct(*(c for c in rows.columns if c not in ("subject", "_layer")))
        newest = rows.groupBy("subject").agg(F.max_by(row, "_layer").alias("_row"))
        return newest.select("subject", "_row.*").where(F.col("class").isNotNull())
    found, later = None, None
    for path in reversed(layers):
        layer = spark.read.schema(STATE_SCHEMA).parquet(path)
        current = layer if later is None else layer.join(later, "subject", "left_anti")
        found = current if found is None else found.unionByName(current)
        later = layer.select("subject") if later is None else later.unionByName(layer.select("subject"))
    return found.where(F.col("class").isNotNull())


def class_names(ents: DataFrame) -> list[Row]:
    """(class, n_subjects, table_name) of every class; reads no properties."""
    return with_table_names(ents.groupBy("class").agg(F.count("*").alias("n_subjects"))).collect()


def class_schemas(
    ents: DataFrame, classes: list[str] | None = None, names: list[Row] | None = None, reserved: tuple[str, ...] = ("id",)
) -> list[ClassSchema]:
    """Table names and column lists of all classes or of ``classes``, whose files alone are read for it.

    Only names and counts reach the driver: the result grows with the schema, not
    with the data.  ``names`` is a result of :func:`class_names`, where all classes can clash.
    """
    names = class_names(ents) if names is None else names
    if classes is not None:
        names = [r for r in names if r["class"] in set(classes)]
        ents = ents.where(F.col("class_key").isin([class_key_of(r["class"]) for r in names]))
    used = ents.select("class", F.explode(F.map_keys("props")).alias("property")).distinct()
    columns: dict[str, list] = {}
    for r in with_column_names(used, reserved).orderBy("class", "position").collect():
        columns.setdefault(r["class"], []).append((r["property"], r["column_name"]))
    return [
        ClassSchema(r["class"], r["table_name"], r["n_subjects"], tuple(columns.get(r["class"], [])))
        for r in sorted(names, key=lambda r: r["class"])
    ]


def write_class_tables(
    ents: DataFrame,
    schemas: list[ClassSchema],
    path: str,
    dataset: str | None,
    missing: str | None,
    other_types: str | None = None,
) -> None:
    """Project classes that have the same columns out of the stage (partition-pruned) and write their tables.

    Several classes get a folder each, named by class key.  ``other_types`` names a column
    for the subjects' other types, as an array.
    """
    keys = [class_key_of(s.cls) for s in schemas]
    members = ents.where(F.col("class_key").isin(keys) & F.col("class").isin([s.cls for s in schemas]))
    extra = [G.types_set_aside(dataset).alias(other_types)] if other_types else []
    if len(schemas) > 1:
        extra.append(F.col("class_key"))
    writer = G.class_table(members, list(schemas[0].columns), dataset, missing, extra).write
    (writer.partitionBy("class_key") if len(schemas) > 1 else writer).parquet(path)


def same_columns(schemas: list[ClassSchema]) -> list[list[ClassSchema]]:
    """The classes in groups whose tables one job can write."""
    groups: dict[tuple, list[ClassSchema]] = {}
    for s in schemas:
        alone = any(c.lower() == "class_key" for _, c in s.columns)
        groups.setdefault((s.columns, s.cls if alone else None), []).append(s)
    return list(groups.values())


def catalog_entry(schema: ClassSchema, path: str | None) -> tuple:
    """A class table's row in the catalog."""
    properties = [p for p, _ in schema.columns]
    columns = ["id"] + [c for _, c in schema.columns]
    return schema.cls, schema.table_name, schema.n_subjects, sorted(properties), columns, properties, path


def planned_catalog(spark: SparkSession, ents: DataFrame) -> DataFrame:
    """The catalog that a load of these entities would give, without paths, from one aggregation."""
    return spark.createDataFrame([catalog_entry(s, None) for s in class_schemas(ents)], TABLE_TYPE)


def write_tables(
    spark: SparkSession,
    ents: DataFrame,
    schemas: list[ClassSchema],
    folder: str,
    dataset: str | None,
    missing: str | None,
    max_parallel: int = 8,
    other_types: str | None = None,
) -> list[tuple]:
    """Write the class tables under ``folder``, several Spark jobs at a time; return their catalog rows.

    There are as many jobs as different column lists, however many classes there are.
    """

    def write(group: list[ClassSchema]) -> list[tuple]:
        name = group[0].table_name
        if len(group) > 1:
            name = "shared-" + class_key_of("\n".join(s.cls for s in group))
        path = stage(spark, f"{folder}/{name}", lambda p: write_class_tables(ents, group, p, dataset, missing, other_types))
        own = (lambda s: f"{path}/class_key={class_key_of(s.cls)}") if len(group) > 1 else lambda s: path
        return [catalog_entry(s, own(s)) for s in group]

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return [entry for entries in pool.map(write, same_columns(schemas)) for entry in entries]


def load_graph(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    dataset: str | None = "ds",
    mode: str = "error",
    on_malformed: str = "drop",
    compat: bool = False,
    delimiter: str = " ",
    missing: str | None = "",
    classes: list[str] | None = None,
    max_parallel: int = 8,
    on_untyped: str = "keep",
    run: str | None = None,
    ancestors: DataFrame | None = None,
    other_types: str | None = None,
) -> DataFrame:
    """Load a graph's line table into stored class tables; return the catalog.

    ``mode``: ``"error"`` refuses a ``root`` that has tables; ``"overwrite"``
    replaces them by a new version.  ``run`` names this input: a repeated call
    with the same name continues a load that was stopped, and changes nothing
    once it is complete.  ``on_malformed="error"`` fails the load on a malformed
    line instead of quarantining it.  ``compat`` applies the legacy term rules.
    ``classes`` restricts which tables are written.  Subjects without a type
    form the ``untyped`` table; ``on_untyped="drop"`` leaves them out and
    ``"error"`` fails the load.  ``dataset=None`` stores cells without a prefix
    and ``missing=None`` stores absent properties as nulls.  ``ancestors`` chooses classes
    by a hierarchy (see :func:`stage_entities`), and ``other_types`` names a column that
    keeps the types set aside.  Merges into the tables must be given the same two.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    before = find_version(spark, root)
    if holds_run(spark, root, run):
        return read_catalog(spark, root)
    if mode == "error" and before is not None:
        raise FileExistsError(f"{root} has tables; pass mode='overwrite' to replace them")
    folder = run_folder(root, before, run)

    def build(path: str) -> None:
        facts = build_facts(lines, compat=compat, on_malformed=on_malformed, delimiter=delimiter)
        write_entities(entity_state(facts, on_untyped, ancestors), path)

    with ThreadPoolExecutor(max_workers=1) as aside:
        quarantine = None if compat or on_malformed != "drop" else aside.submit(write_quarantine, spark, lines, folder)
        state = [stage(spark, f"{folder}/state", build)]
        ents = read_entities(spark, state)
        schemas = class_schemas(ents, classes, reserved=reserved_names(other_types))
        tables = write_tables(spark, ents, schemas, table_folder(folder), dataset, missing, max_parallel, other_types)
    publish(spark, root, before, "load", state, tables, run, quarantine and quarantine.result())
    return read_catalog(spark, root)


def reserved_names(other_types: str | None) -> tuple[str, ...]:
    """Column names of class tables that no property may take."""
    return ("id", other_types) if other_types else ("id",)


def write_quarantine(spark: SparkSession, lines: DataFrame, folder: str) -> str:
    """Store the malformed lines of a run and return their path."""
    return stage(spark, f"{folder}/quarantine", lambda path: malformed_lines(lines).write.parquet(path))


def schemas_from_catalog(rows: list[Row]) -> list[ClassSchema]:
    """Rebuild :class:`ClassSchema` objects from collected catalog rows."""
    return [
        ClassSchema(
            cls=r["class"],
            table_name=r["table_name"],
            n_subjects=int(r["n_subjects"]),
            columns=tuple(zip(r["column_properties"], list(r["columns"])[1:])),
        )
        for r in rows
    ]


def vocabulary_frame(spark: SparkSession, schemas: list[ClassSchema]) -> DataFrame:
    """(class, property, column) rows of the given schemas; one row per class column."""
    rows = [(s.cls, p, c) for s in schemas for p, c in s.columns]
    return spark.createDataFrame(rows, "class string, property string, column string")


#: The most characters of names that are broadcast.
BROADCAST_CHARS = 10_000_000


def state_cells(
    spark: SparkSession, ents: DataFrame, schemas: list[ClassSchema], dataset: str | None = "ds", missing: str = ""
) -> DataFrame:
    """Every property cell of the class tables, computed from the entity state.

    Each subject is joined with its class's column list.  The list has one row
    per class column (a schema-sized table whose size is known on the driver),
    so it is broadcast up to ``BROADCAST_CHARS`` characters and shuffled
    otherwise.
    """
    n_chars = sum(len(s.cls) + len(p) + len(c) for s in schemas for p, c in s.columns)
    vocab = vocabulary_frame(spark, schemas)
    vocab = F.broadcast(vocab) if n_chars <= BROADCAST_CHARS else vocab
    value = F.try_element_at(F.col("props"), F.col("property"))
    nested = isinstance(ents.schema["props"].dataType.valueType, TY.StructType)
    if nested:
        value = value.getField("object")
    return ents.join(vocab, "class").select(
        "class",
        G.provenance(F.col("subject"), dataset).alias("id"),
        "property",
        "column",
        F.coalesce(G.provenance(value, dataset), F.lit(missing)).alias("value"),
    )


def open_class_table(spark: SparkSession, root: str, cls: str) -> DataFrame:
    """Open one stored class table through the catalog."""
    rows = read_catalog(spark, root).where(F.col("class") == F.lit(cls)).select("path").collect()
    if not rows:
        raise KeyError(f"no table for class {cls!r} in {root}")
    return spark.read.parquet(rows[0]["path"])


def catalog_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every property cell of every stored table: ``class, id, property, column, value``.

    The catalog tells each table's columns, so no file is opened to plan this.
    """
    catalog = read_catalog(spark, root).collect()
    parts = []
    for entry in catalog:
        cols = list(entry["columns"])[1:]
        if not cols:
            continue
        table = spark.read.schema(", ".join(f"{quote_name(c)} string" for c in entry["columns"])).parquet(entry["path"])
        cells = ", ".join(
            f"struct({quote_text(p)} AS property, {quote_text(c)} AS column, _{n} AS value)"
            for n, (p, c) in enumerate(zip(entry["column_properties"], cols))
        )
        numbered = table.toDF("id", *(f"_{n}" for n in range(len(cols))))
        parts.append(numbered.selectExpr(f"{quote_text(entry['class'])} AS class", "id", f"inline(array({cells}))"))
    if not parts:
        schema = "class string, id string, property string, column string, value string"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
