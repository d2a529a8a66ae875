"""Merge a series of batches that have all landed, with a version for each.

Merging them one after the other costs a round of jobs per batch.  Here the
series is worked out at once: each subject's row after every batch that
mentions it holds from that batch until the next one that does.  The class lists
and schemas of all versions follow from where rows begin and end, and tables
with the same columns are written together, whatever their version.
The versions equal those of single merges.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplestack.functions.names import with_column_names, with_table_names
from triplestack.operators import graph as G
from triplestack.plans import load as L
from triplestack.plans.merge import MAX_LAYERS, state_rows
from triplestack.plans.versions import find_version, held_runs, publish_rows, run_folder, stage, table_folder
from triplestack.session import child_names, stored
from triplestack.sources.triples import malformed_lines, triples_scan

SPAN_SCHEMA = f"{L.STATE_SCHEMA}, batch int, until int"


def state_spans(last: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Each subject's state after every batch that mentions it, and the next such batch (``until``).

    ``last`` has the last statements of each batch, numbered from 1.  Rows of the ``old`` state are of batch 0.
    """
    untouched = None
    if old is not None:
        touched = last.select("subject").distinct()
        untouched = old.join(touched, "subject", "left_anti").withColumns({"batch": F.lit(0), "until": F.lit(None).cast("int")})
        kind = F.when(F.col("property").isNull(), F.col("object"))
        known = state_rows(old.join(touched, "subject", "left_semi")).withColumns({"type": kind, "batch": F.lit(0)})
        last = last.unionByName(known)
    in_order = Window.partitionBy("subject", "property", "type").orderBy("batch")
    # Dealt by subject once, for all steps.
    values = last.repartition("subject").select(
        "subject", "property", "type", F.max(F.struct("seq", "object")).over(in_order).alias("_v"),
        F.col("batch").alias("_from"), F.lead("batch").over(in_order).alias("_to"),
    ).withColumn("_batches", F.collect_set("_from").over(Window.partitionBy("subject")))
    held = F.filter("_batches", lambda b: (b >= F.col("_from")) & (F.col("_to").isNull() | (b < F.col("_to"))))
    rows = values.select("*", F.explode(held).alias("batch")).select(
        "subject", "property", "type", "_v.object", "_v.seq", "batch",
        F.array_min(F.filter("_batches", lambda b: b > F.col("batch"))).alias("until"),
    )
    spans = L.stage_entities(rows, keys=("subject", "batch", "until"))
    return spans if untouched is None else spans.unionByName(untouched)


def _schemas(spark: SparkSession, spans: DataFrame, n: int) -> tuple[list[list[L.ClassSchema]], list[set[str]]]:
    """The class schemas after each batch, and the classes that it touched.

    Only counts per class and property reach the driver, for the batches that change them.
    """
    ends = F.array(*(F.struct(F.col(at).alias("at"), F.lit(n).alias("n")) for at, n in (("batch", 1), ("until", -1))))
    used = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("props"))
    changes = spans.select("class", F.explode(used).alias("property"), ends.alias("_ends")).select("class", "property", F.inline("_ends"))
    found = changes.where("at IS NOT NULL").groupBy("at", "class", "property").agg(F.sum("n").alias("n")).collect()
    now, touched, sizes, vocabulary = Counter(), [set() for _ in range(n + 1)], {}, []
    by_batch: list[list] = [[] for _ in range(n + 1)]
    for r in found:
        by_batch[r["at"]].append(r)
    for batch, rows in enumerate(by_batch):
        for r in rows:
            now[r["class"], r["property"]] += r["n"]
            touched[batch].add(r["class"])
        for (cls, prop), count in now.items():
            if count and prop is None:
                sizes[batch, cls] = count
            elif count:
                vocabulary.append((batch, cls, prop))
    named = with_table_names(spark.createDataFrame(list(sizes), "batch int, class string"), within=["batch"]).collect()
    columns: dict[tuple, list] = {}
    if vocabulary:
        props = spark.createDataFrame(vocabulary, "batch int, class string, property string")
        for r in with_column_names(props, within=["batch"]).orderBy("batch", "class", "position").collect():
            columns.setdefault((r["batch"], r["class"]), []).append((r["property"], r["column_name"]))
    schemas: list[list[L.ClassSchema]] = [[] for _ in range(n + 1)]
    for r in sorted(named, key=lambda r: r["class"]):
        key = r["batch"], r["class"]
        schemas[r["batch"]].append(L.ClassSchema(r["class"], r["table_name"], sizes[key], tuple(columns.get(key, []))))
    return schemas, touched


def _write_tables(members: DataFrame, wanted: list[tuple[int, L.ClassSchema]], folder: str, dataset, missing, max_parallel) -> dict:
    """Write the tables of batches and classes, those with the same columns in one job; return their paths."""
    spark, groups = members.sparkSession, {}
    for batch, s in wanted:
        alone = any(c.lower() == "class_key" for _, c in s.columns)
        groups.setdefault((s.columns, (batch, s.cls) if alone else None), []).append((batch, s.cls))
    key = F.concat_ws("-", "batch", "class_key")

    def write(item: tuple) -> dict:
        (columns, alone), tables = item
        keys = {t: f"{t[0]}-{L.class_key_of(t[1])}" for t in tables}
        extra = [] if alone else [key.alias("class_key")]

        def project(path: str) -> None:
            writer = G.class_table(members.where(key.isin(list(keys.values()))), list(columns), dataset, missing, extra).write
            (writer if alone else writer.partitionBy("class_key")).parquet(path)

        path = stage(spark, f"{folder}/{L.class_key_of(chr(10).join(sorted(keys.values())))}", project)
        return {t: path if alone else f"{path}/class_key={k}" for t, k in keys.items()}

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return {t: path for paths in pool.map(write, groups.items()) for t, path in paths.items()}


def merge_series(
    spark: SparkSession, lines: DataFrame, root: str, runs: list[str], dataset: str | None = "ds", missing: str | None = "",
    max_parallel: int = 8,
) -> None:
    """Merge the batches named ``runs``, in this order, into the tables under ``root``; each makes a version.

    The column ``run`` of ``lines`` names each line's batch.  If there are no tables yet, the first
    batch is loaded.  Batches that the newest version contains are left out, and a repeated call
    continues one that was stopped; all new versions appear at once.
    """
    before = find_version(spark, root)
    done = held_runs(spark, root)
    runs = [r for r in runs if r not in done]
    if not runs:
        return
    folder = run_folder(root, before, L.class_key_of("\n".join(runs)))
    number = F.array_position(F.lit(runs), F.col("run")).cast("int")
    lines = lines.where(F.col("run").isin(runs)).withColumn("batch", number).drop("run")

    def quarantine(path: str) -> None:
        malformed_lines(lines).write.partitionBy("batch").parquet(path)

    def spans(path: str) -> None:
        statements = triples_scan(lines, on_malformed="drop", dedupe=False)
        last = stored(L.last_statements(G.triples_normalize(statements), keys=("batch",)), "batches")
        old = L.read_entities(spark, before["state"]) if before else None
        L.write_entities(state_spans(last, old), path, ("batch", "class_key"))

    with ThreadPoolExecutor(max_workers=1) as aside:
        malformed = aside.submit(stage, spark, f"{folder}/quarantine", quarantine)
        changes = stage(spark, f"{folder}/changes", spans)
        found = spark.read.schema(SPAN_SCHEMA).parquet(changes)
        schemas, touched = _schemas(spark, found, len(runs))
        malformed = malformed.result()

    # Which tables each version needs anew, and whether its state starts a new layer.
    known = {t["class"]: (t["table_name"], tuple(t)) for t in before["tables"]} if before else {}
    layers, states, anew, members = len(before["state"]) if before else 0, [], [], {}
    for n in range(1, len(runs) + 1):
        fresh = [s for s in schemas[n] if s.cls in touched[n] or known.get(s.cls, [None])[0] != s.table_name]
        whole = bool(fresh) and layers >= MAX_LAYERS
        layers = 1 if whole else layers + bool(touched[n])
        states.append(whole)
        anew.append(fresh)
        for s in schemas[n] if whole else fresh:
            members.setdefault(s.cls, []).append(n)
        known = {s.cls: (s.table_name, None) for s in schemas[n]}

    def write_members(path: str) -> None:
        pairs = spark.createDataFrame(list(members.items()), "class string, _in array<int>")
        held = F.filter("_in", lambda n: (n >= F.col("batch")) & (F.col("until").isNull() | (n < F.col("until"))))
        rows = found.join(F.broadcast(pairs), "class").withColumn("batch", F.explode(held)).drop("until", "_in")
        # Only states need the positions of statements, class tables don't.
        in_state = F.col("batch").isin([n for n, whole in enumerate(states, 1) if whole])
        nowhere = F.lit(None).cast(L.SEQ_TYPE).alias("seq")
        bare = F.transform_values("props", lambda _, v: F.struct(v["object"].alias("object"), nowhere))
        rows = rows.withColumns({"types": F.when(in_state, F.col("types")), "props": F.when(in_state, F.col("props")).otherwise(bare)})
        L.write_entities(rows, path, ("batch", "class_key"))

    staged = stage(spark, f"{folder}/members", write_members)
    rows = spark.read.schema(f"{L.STATE_SCHEMA}, batch int").parquet(staged)
    wanted = [(n, s) for n, fresh in enumerate(anew, 1) for s in fresh]
    paths = _write_tables(rows, wanted, table_folder(folder), dataset, missing, max_parallel)

    with_bad = set(child_names(spark, malformed))
    current = {t["class"]: tuple(t) for t in before["tables"]} if before else {}
    state, version, versions = before["state"] if before else [], before["version"] if before else 0, []
    for n, run in enumerate(runs, 1):
        new = {s.cls: L.catalog_entry(s, paths[n, s.cls]) for s in anew[n - 1]}
        current = {s.cls: new.get(s.cls) or current[s.cls] for s in schemas[n]}
        if states[n - 1]:
            state = [f"{staged}/batch={n}"]
        elif touched[n]:
            state = [*state, f"{changes}/batch={n}"]
        elif not state:  # no statement yet
            empty = spark.createDataFrame([], L.STATE_SCHEMA)
            state = [stage(spark, f"{folder}/empty", lambda path: empty.write.parquet(path))]
        bad = f"{malformed}/batch={n}" if f"batch={n}" in with_bad else None
        operation = "merge" if version else "load"
        versions.append((version + 1, version or None, operation, run, state, bad, list(current.values())))
        version += 1
    publish_rows(spark, root, versions)
