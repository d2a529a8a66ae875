"""Ready-made jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the line
tables ``triple_lines``, ``ontology_lines``, ``csv_lines`` and ``json_lines``
and the saved ``mapping_specs``, each as ``<name>.parquet``.  Each returns a
DataFrame; jobs that store tables write them under a fresh folder in the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.functions.names import quote_name, short_name, with_column_names, with_table_names
from triplestack.operators import graph as G
from triplestack.plans import load as L
from triplestack.plans.versions import find_version, list_versions
from triplestack.session import new_work_dir, stored
from triplestack.sources import triples as S
from triplestack.sources.lines import distinct_lines, read_line_table

DATASET = "ds"
HUB = "geo.example.org/resource/network/regional-net"
BUS_STOP = "geo.example.org/ont/Bus-Stop"
TRAM_STOP = "geo.example.org/ont/Tram-Stop"
PLACE = "geo.example.org/ont/Place"
PARK = "geo.example.org/ont/Park"
CITY = "geo.example.org/ont/City"
ROUTE = "geo.example.org/ont/Route"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open one stored line table of the folder."""
    return read_line_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def graph_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph's line table."""
    return table(spark, tables_dir, "triple_lines")


def statements(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Valid statements, malformed lines left out; copies of a line once unless ``dedupe`` is off."""
    return S.triples_scan(graph_lines(spark, tables_dir), on_malformed="drop", dedupe=dedupe).select(
        *S.STATEMENT_COLUMNS
    )


def facts(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Cleaned statements, type assertions marked by a null property.

    Jobs that only keep last values, classes or property sets pass
    ``dedupe=False``: copies of a line cannot change them, and skipping the
    copy removal saves a shuffle of all statements.
    """
    return G.triples_normalize(statements(spark, tables_dir, dedupe))


def last(spark: SparkSession, tables_dir: str, with_types: bool = False) -> DataFrame:
    """Per (subject, property): the last value, its position and the statement count."""
    return G.last_statements(facts(spark, tables_dir), with_types=with_types)


def ents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject with its chosen class and last property values."""
    return G.entities(G.last_statements(facts(spark, tables_dir, dedupe=False), with_counts=False))


# -- parsing -------------------------------------------------------------------


def triples_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid statement line with its raw terms and position."""
    return statements(spark, tables_dir)


def triples_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement with cleaned terms; rdf:type assertions have a null property."""
    return facts(spark, tables_dir).select(*S.STATEMENT_COLUMNS)


def type_assertions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class membership statement, repeats on separate lines kept."""
    return distinct_lines(G.type_assertions(facts(spark, tables_dir, dedupe=False)))


def triple_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement as display text 'Stop: subject,property,object' with raw terms."""
    return S.triple_listing(statements(spark, tables_dir), label="Stop")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return lines that are neither blank, a comment, nor a valid statement, with their landing time."""
    found = S.malformed_lines(graph_lines(spark, tables_dir))
    return stored(found.select("source_file", "line_no", "line", "arrived_at"), "quarantine")


def file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed graph file: rows, repeats, line kinds and its times."""
    return S.file_load_report(graph_lines(spark, tables_dir))


def subject_property_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per raw subject term, with and without type assertions."""
    return G.subject_property_count(statements(spark, tables_dir))


def subject_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement about the network hub, in file order."""
    about_hub = facts(spark, tables_dir, dedupe=False).where(F.col("subject") == F.lit(HUB))
    return distinct_lines(about_hub.select("source_file", "line_no", "property", "object"))


# -- subjects and classes ----------------------------------------------------


def subject_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statements about each subject as property=object strings in file order."""
    return G.subject_groups(facts(spark, tables_dir))


def subject_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement of each subject with its ordinal in file order (the long form of subject_groups)."""
    return G.subject_pairs(facts(spark, tables_dir))


def subject_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's chosen (last) class, all its types and its property count."""
    return G.subject_class(facts(spark, tables_dir, dedupe=False))


def class_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen classes and their subject counts."""
    return G.class_list(ents(spark, tables_dir))


def class_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's schema: the properties its members use, with member counts."""
    return G.class_properties(ents(spark, tables_dir))


def property_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's property reduced to its last value, with the statement count."""
    return G.property_last_value(last(spark, tables_dir))


def class_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects whose chosen class is Place, with their last property values."""
    return G.class_members(ents(spark, tables_dir), PLACE)


def class_table_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique, path-safe storage name for every chosen class."""
    return with_table_names(G.class_list(ents(spark, tables_dir)).select("class"))


def class_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column name and position each class property gets in its table."""
    return with_column_names(G.class_properties(ents(spark, tables_dir)).select("class", "property"))


def vocabulary_short_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes and properties under ds:lastSegment short names, as mapping targets."""
    vocab = G.class_properties(ents(spark, tables_dir))
    return vocab.select(
        "class",
        "property",
        short_name(DATASET, F.col("class")).alias("class_name"),
        short_name(DATASET, F.col("property")).alias("property_name"),
    )


def class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the Bus-Stop wide table, computed without storing it."""
    e = ents(spark, tables_dir)
    # The members feed both the column list and the cells; checkpointing them once
    # to the shared folder avoids building the entities twice.
    members = e.where(F.col("class") == F.lit(BUS_STOP)).checkpoint()
    cols = (
        with_column_names(G.class_properties(members).select("class", "property"))
        .select("property", "column_name", "position")
        .collect()
    )
    columns = [(r["property"], r["column_name"]) for r in sorted(cols, key=lambda r: r["position"])]
    return G.table_cells(G.class_table(members, columns, dataset=DATASET))


# -- stored tables -----------------------------------------------------------


def loaded_root(spark: SparkSession, tables_dir: str, name: str = "load", **options) -> str:
    """Load the graph into a fresh folder of the shared work area and return its root."""
    root = new_work_dir(spark, name)
    L.load_graph(spark, graph_lines(spark, tables_dir), root, dataset=DATASET, **options)
    return root


def load_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole graph into one stored table per class; return the catalog."""
    root = loaded_root(spark, tables_dir)
    return L.read_catalog(spark, root).select("class", "table_name", "n_subjects", "properties")


OTHER_TYPES = "is_also_of_type"


def load_graph_by_ontology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load with classes chosen by the ontology's hierarchy; return every cell and every type set aside."""
    from triplestack.operators import ontology as O

    ancestors = O.proper_ancestors(O.class_hierarchy_closure(ontology_facts(spark, tables_dir)))
    root = loaded_root(spark, tables_dir, "load-by-ontology", ancestors=ancestors, other_types=OTHER_TYPES)
    members = L.read_entities(spark, find_version(spark, root)["state"])
    others = members.select(
        "class", G.provenance(F.col("subject"), DATASET).alias("id"), F.lit(OTHER_TYPES).alias("column"),
        F.explode(G.types_set_aside(DATASET)).alias("value"),
    )
    return L.catalog_cells(spark, root).select(*others.columns).unionByName(others)


def superclass_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of all places, subclasses included, queried by name and given as cells."""
    from triplestack.operators import ontology as O
    from triplestack.operators.query import sql_query
    from triplestack.plans.hierarchy import superclass_table as combined

    closure = O.class_hierarchy_closure(ontology_facts(spark, tables_dir))
    below = [r["class"] for r in closure.where(F.col("ancestor") == PLACE).select("class").distinct().collect()]
    root = loaded_root(spark, tables_dir, classes=[PLACE, *below])
    places, columns = combined(spark, root, PLACE, closure, DATASET)
    found = sql_query(spark, {"place": places}, "SELECT * FROM place")
    cells = [F.struct(F.lit(p).alias("property"), F.col(quote_name(c)).alias("value")) for p, c in columns]
    return found.select("id", "class", F.inline(F.array(*cells)))


def property_value_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return every value of the properties whose repeated values the class tables overwrite."""
    from triplestack.plans.values import write_value_tables

    root = loaded_root(spark, tables_dir)
    return write_value_tables(spark, root, facts(spark, tables_dir, dedupe=False), f"{root}/values", DATASET)


def typed_class_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the class tables with typed columns and return their cells, rejected values too."""
    from triplestack.plans.typed import write_typed_tables

    root = loaded_root(spark, tables_dir)
    return write_typed_tables(spark, root, f"{root}/typed", DATASET)


def load_graph_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load with the legacy term rules and return every property cell of every table."""
    root = loaded_root(spark, tables_dir, "load-compat", compat=True)
    return L.catalog_cells(spark, root).select("class", "id", "property", "value")


def class_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the stored Park table through the catalog and list its ids with SQL."""
    from triplestack.operators.query import sql_query

    root = loaded_root(spark, tables_dir, classes=[PARK])
    parks = L.open_class_table(spark, root, PARK)
    return sql_query(spark, {"park": parks}, "SELECT id FROM park")


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 Park rows by id, with their label cell."""
    from triplestack.operators.query import table_preview as preview

    root = loaded_root(spark, tables_dir, classes=[PARK])
    parks = L.open_class_table(spark, root, PARK)
    label = F.col("`" + T.LABEL + "`") if T.LABEL in parks.columns else F.lit("")
    return preview(parks.select("id", label.alias("label")), 10, order_by=["id"])


def class_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and empty cells of every stored class table."""
    from triplestack.operators.profile import class_table_stats as stats

    root = loaded_root(spark, tables_dir)
    return stats(L.read_catalog(spark, root), L.read_entities(spark, find_version(spark, root)["state"]))


# -- profiling -----------------------------------------------------------------


def duplicate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that occur on more than one line, with line and file counts."""
    from triplestack.operators import profile as P

    return P.duplicate_triples(statements(spark, tables_dir))


def untyped_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects without a type, with their statement count and last label."""
    from triplestack.operators import profile as P

    return P.untyped_subjects(facts(spark, tables_dir))


def multi_typed_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with several distinct types: the chosen class and the types set aside."""
    from triplestack.operators import profile as P

    return P.multi_typed_subjects(G.subject_class(facts(spark, tables_dir, dedupe=False)))


def class_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of types asserted for the same subject, with subject counts."""
    from triplestack.operators import profile as P

    return P.class_cooccurrence(facts(spark, tables_dir, dedupe=False))


def literal_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property, the kinds and datatypes of its values."""
    from triplestack.operators import profile as P

    return P.literal_kind_profile(statements(spark, tables_dir))


def language_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-tagged literals per property and lower-cased tag."""
    from triplestack.operators import profile as P

    return P.language_tag_counts(statements(spark, tables_dir))


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets never described as a subject."""
    from triplestack.operators import profile as P

    return P.dangling_links(facts(spark, tables_dir))


def top_linked_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most linked-to resources."""
    from triplestack.operators import profile as P

    return P.top_linked_resources(facts(spark, tables_dir), 100)


def class_link_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links by source class, property and target class."""
    from triplestack.operators import profile as P

    f = facts(spark, tables_dir)
    return P.class_link_summary(f, G.entities(G.last_statements(f, with_counts=False)))


def label_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label statements containing the word gate in any case, with the subject's class."""
    from triplestack.operators import profile as P

    return distinct_lines(P.label_search(statements(spark, tables_dir, dedupe=False), ents(spark, tables_dir), "gate"))


def property_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each class's subjects that have each of its properties."""
    from triplestack.operators import profile as P

    return P.property_fill_rates(ents(spark, tables_dir))


def multi_valued_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where one-value-per-cell drops data: subjects with several distinct values."""
    from triplestack.operators import profile as P

    f = facts(spark, tables_dir, dedupe=False)
    return P.multi_valued_properties(f, G.entities(G.last_statements(f, with_counts=False)))


def numeric_property_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, range and mean of numeric typed last values per class and property."""
    from triplestack.operators import profile as P

    return P.numeric_property_stats(ents(spark, tables_dir))


def stop_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus and tram stops per 0.1-degree cell of their last coordinates."""
    from triplestack.operators import profile as P

    return P.stop_density_grid(
        ents(spark, tables_dir), [BUS_STOP, TRAM_STOP], "geo.example.org/ont/lat", "geo.example.org/ont/lon"
    )


def column_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed typed column for each class-table column from its datatypes."""
    from triplestack.operators import profile as P

    e = ents(spark, tables_dir)
    names = with_column_names(G.class_properties(e).select("class", "property"))
    return P.column_type_inference(e, names)


# -- ontology ----------------------------------------------------------------


def ontology_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid statements of the ontology, raw terms."""
    return S.triples_scan(table(spark, tables_dir, "ontology_lines"), on_malformed="drop").select(
        *S.STATEMENT_COLUMNS
    )


def ontology_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ontology statements."""
    return G.triples_normalize(ontology_statements(spark, tables_dir))


def inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resource's types: those that the graph states and those that the ontology implies."""
    from triplestack.operators import ontology as O

    ontology = ontology_facts(spark, tables_dir)
    implied = stored(O.implied_classes(ontology, O.class_hierarchy_closure(ontology)), "implied-classes")
    return O.inferred_types(facts(spark, tables_dir, dedupe=False), implied)


def operator_city_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stops and routes each transit operator serves in each city, with totals."""
    from triplestack.operators.service import operator_city_service as service

    found = facts(spark, tables_dir, dedupe=False)
    return service(stored(G.last_statements(found, with_counts=False), "last"), found, "geo.example.org/ont/")


def property_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property's rdfs:domain classes as written."""
    from triplestack.operators import ontology as O

    return O.property_domains(ontology_statements(spark, tables_dir))


def class_hierarchy_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class's ancestors through rdfs:subClassOf with the least distance."""
    from triplestack.operators import ontology as O

    return O.class_hierarchy_closure(ontology_facts(spark, tables_dir))


def most_specific_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's most specific type beside its last type."""
    from triplestack.operators import ontology as O

    f = facts(spark, tables_dir, dedupe=False)
    closure = O.class_hierarchy_closure(ontology_facts(spark, tables_dir))
    return O.most_specific_class(f, closure, G.entities(G.last_statements(f, with_counts=False)))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(class, property) pairs whose class satisfies none of the property's declared domains."""
    from triplestack.operators import ontology as O

    f = facts(spark, tables_dir)
    lst = G.last_statements(f)
    onto = ontology_facts(spark, tables_dir)
    return O.domain_violations(lst, G.entities(lst), onto, O.class_hierarchy_closure(onto))


def ontology_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties used in data versus declared in the ontology."""
    from triplestack.operators import ontology as O

    return O.ontology_coverage(ontology_facts(spark, tables_dir), facts(spark, tables_dir))


# -- link graph --------------------------------------------------------------


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected link graph."""
    from triplestack.operators import links as K

    return K.link_components(facts(spark, tables_dir, dedupe=False))


def link_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least number of directed hops from the network hub."""
    from triplestack.operators import links as K

    return K.link_hop_distance(facts(spark, tables_dir, dedupe=False), HUB)


def resource_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every subject over the directed link graph."""
    from triplestack.operators import links as K

    return K.resource_rank(facts(spark, tables_dir, dedupe=False))


# -- estimates ---------------------------------------------------------------


def approx_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: exact statement count and estimated distinct objects."""
    from triplestack.operators import approx as A

    return A.approx_distinct_objects(facts(spark, tables_dir))


def approx_subjects_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects per asserted type."""
    from triplestack.operators import approx as A

    return A.approx_subjects_per_class(facts(spark, tables_dir, dedupe=False))


def approx_literal_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: literal count, max length and approximate length quantiles."""
    from triplestack.operators import approx as A

    return A.approx_literal_length_quantiles(statements(spark, tables_dir))


def frequent_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property, the values making up at least 1% of its statements."""
    from triplestack.operators import approx as A

    return A.frequent_objects(facts(spark, tables_dir), 0.01)


def class_member_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform sample of up to 100 subjects per chosen class."""
    from triplestack.operators import approx as A

    return A.class_member_sample(ents(spark, tables_dir), 100)


# -- tabular entities ----------------------------------------------------------

CSV_FOLDERS = {"csv/": ",", "txt/": ";"}
STOP_COLUMNS = ["lat", "lon", "place"]
VENUE_COLUMNS = ["venue_id", "name", "city", "capacity", "opened", "notes"]


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tabular entities' line table."""
    return table(spark, tables_dir, "csv_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop CSV rows as strings named by each file's header."""
    from triplestack.sources.tabular import csv_scan as scan

    return scan(csv_lines(spark, tables_dir), "csv/stops/", STOP_COLUMNS, ",")


def csv_entity_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header attributes of every CSV and text entity file."""
    from triplestack.sources.tabular import csv_entity_attributes as attrs

    return attrs(csv_lines(spark, tables_dir), CSV_FOLDERS)


def csv_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records whose field count differs from their header's."""
    from triplestack.sources.tabular import csv_bad_rows as bad

    return bad(csv_lines(spark, tables_dir), CSV_FOLDERS)


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless stop-code text as code, place and zone strings."""
    from triplestack.sources.tabular import text_scan as scan

    return scan(csv_lines(spark, tables_dir), "plain/", ["code", "place", "zone"], ",")


def provenance_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop CSV rows with every present value tagged csv:."""
    from triplestack.sources.tabular import provenance_prefix as prefix

    return prefix(csv_scan(spark, tables_dir), STOP_COLUMNS, "csv")


def csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each semicolon-separated text file into its own Parquet dataset."""
    from triplestack.sources.tabular import csv_to_parquet as convert

    return convert(spark, csv_lines(spark, tables_dir), "txt/", new_work_dir(spark, "csv-to-parquet"), ";", ".txt")


def json_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-lines records that are not one well-formed JSON object."""
    from triplestack.sources.jsonl import json_bad_records as bad

    return bad(table(spark, tables_dir, "json_lines"))


def json_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-lines file's top-level fields and their covering types."""
    from triplestack.sources.jsonl import json_schema_report as report

    return report(table(spark, tables_dir, "json_lines"))


def json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each JSON-lines file into its own Parquet dataset."""
    from triplestack.sources.jsonl import json_to_parquet as convert

    return convert(spark, table(spark, tables_dir, "json_lines"), new_work_dir(spark, "json-to-parquet"))


def json_class_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store nested JSON records as flat tables, one for each kind of record and each array, and return their cells."""
    from triplestack.sources.json_tables import write_json_tables

    return write_json_tables(spark, table(spark, tables_dir, "json_lines"), new_work_dir(spark, "json-tables"), DATASET)


# -- mappings and unified tables ------------------------------------------------


def mapping_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved entity-to-class mappings."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/mapping_specs.parquet")


def _mapping_context(spark: SparkSession, tables_dir: str):
    from triplestack.operators import mapping as M
    from triplestack.plans.unify import entity_attributes

    catalog = L.planned_catalog(spark, ents(spark, tables_dir))
    specs = mapping_specs(spark, tables_dir)
    lines = csv_lines(spark, tables_dir)
    attributes = entity_attributes(lines, CSV_FOLDERS)
    problems = M.mapping_problems(specs, catalog, attributes, DATASET)
    return catalog, specs, lines, problems


def mapping_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every saved mapping."""
    return _mapping_context(spark, tables_dir)[3]


def unified_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered column list of each valid mapping's unified table."""
    from triplestack.operators import mapping as M
    from triplestack.plans.unify import entity_rows, separator_for

    catalog, specs, lines, problems = _mapping_context(spark, tables_dir)
    entries = {r["class"]: r for r in catalog.collect()}
    rows = []
    for m in M.valid_mappings(specs, catalog, problems, DATASET):
        entry = entries[m.cls]
        class_columns = list(zip(entry["column_properties"], list(entry["columns"])[1:]))
        _, attributes = entity_rows(lines, m.csv_path, separator_for(m.csv_path, CSV_FOLDERS))
        m = M.with_columns(m, attributes)
        for pos, col in enumerate(M.unified_columns(m, class_columns, attributes), 1):
            rows.append((m.mapping_id, pos, col))
    return spark.createDataFrame(rows, "mapping_id bigint, position int, column string")


def _mapping(spark: SparkSession, tables_dir: str, mapping_id: int):
    from triplestack.operators import mapping as M

    catalog, specs, lines, problems = _mapping_context(spark, tables_dir)
    valid = {m.mapping_id: m for m in M.valid_mappings(specs, catalog, problems, DATASET)}
    if mapping_id not in valid:
        raise ValueError(f"mapping {mapping_id} has problems; see mapping_validation")
    return lines, valid[mapping_id]


def entity_same_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop CSV rows made members of mapping 1's class."""
    from triplestack.operators import mapping as M
    from triplestack.plans.unify import entity_rows

    lines, m = _mapping(spark, tables_dir, 1)
    rows, attributes = entity_rows(lines, m.csv_path, ",")
    return M.entity_same_as(rows, M.with_columns(m, attributes), attributes)


def entity_subclass_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue CSV rows made a class of their own below mapping 2's class."""
    from triplestack.operators import mapping as M
    from triplestack.plans.unify import entity_rows

    lines, m = _mapping(spark, tables_dir, 2)
    rows, attributes = entity_rows(lines, m.csv_path, ",")
    return M.entity_subclass_of(rows, M.with_columns(m, attributes), attributes)


def unified_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that several stop rows share under mapping 1."""
    rows = entity_same_as(spark, tables_dir).where(F.col("place").isNotNull())
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in STOP_COLUMNS])).alias("n_distinct"),
    ).where(F.col("n_rows") >= 2)


def _unified_cells(spark: SparkSession, tables_dir: str, mapping_id: int) -> DataFrame:
    from triplestack.plans.unify import build_unified

    lines, m = _mapping(spark, tables_dir, mapping_id)
    root = loaded_root(spark, tables_dir, classes=[m.cls])
    unified, columns = build_unified(spark, root, lines, m, CSV_FOLDERS, DATASET)
    path = f"{root}/unified/{mapping_id}"
    unified.write.mode("overwrite").parquet(path)
    return _cells_with_origin(spark.read.parquet(path), columns)


def _cells_with_origin(stored: DataFrame, columns: list[str]) -> DataFrame:
    from triplestack.functions.names import quote_name

    values = [c for c in columns if c != "id"]
    return stored.select(
        "id",
        "origin",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(quote_name(c)).alias("value")) for c in values])).alias("_c"),
    ).select("id", "_c.column", "_c.value", "origin")


def unified_class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored Bus-Stop table united with mapping 1's stop rows, as cells."""
    return _unified_cells(spark, tables_dir, 1)


def unified_subclass_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored Place table united with mapping 2's venue rows, as cells."""
    return _unified_cells(spark, tables_dir, 2)


def unified_tables_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store one unified table per valid mapping; report row counts."""
    from triplestack.plans.unify import write_unified_tables

    root = loaded_root(spark, tables_dir)
    return write_unified_tables(
        spark, root, csv_lines(spark, tables_dir), mapping_specs(spark, tables_dir), CSV_FOLDERS, root, DATASET
    )


# -- stored-table jobs ---------------------------------------------------------


def stop_city_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus-Stop rows joined to City rows through locatedIn, with SQL over the stored tables."""
    from triplestack.operators.query import sql_query

    root = loaded_root(spark, tables_dir, classes=[BUS_STOP, CITY])
    stops = L.open_class_table(spark, root, BUS_STOP)
    cities = L.open_class_table(spark, root, CITY)
    label = "`" + T.LABEL + "`"
    return sql_query(
        spark,
        {"bus_stop": stops, "city": cities},
        f"""SELECT s.id AS stop_id, s.{label} AS stop_label, c.id AS city_id, c.{label} AS city_label
            FROM bus_stop s JOIN city c ON s.`geo.example.org/ont/locatedIn` = c.id""",
    )


def class_table_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored class tables written back out as N-Triples lines."""
    from triplestack.plans.export import class_table_triples as triples, write_ntriples

    root = loaded_root(spark, tables_dir)
    lines = triples(spark, root)
    write_ntriples(lines, f"{root}/ntriples")
    return spark.read.text(f"{root}/ntriples").select(F.col("value").alias("line"))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored class table exported as CSV and verified by reading back."""
    from triplestack.plans.export import export_class_tables_csv

    root = loaded_root(spark, tables_dir)
    return export_class_tables_csv(spark, root, f"{root}/csv")


CUTOFF = datetime.datetime(2026, 3, 16, tzinfo=datetime.timezone.utc)


def _merged(spark: SparkSession, tables_dir: str) -> str:
    from triplestack.plans.merge import merge_graph

    lines = graph_lines(spark, tables_dir)
    early = F.col("arrived_at") < F.lit(CUTOFF)
    root = new_work_dir(spark, "merge")
    L.load_graph(spark, lines.where(early), root, dataset=DATASET)
    merge_graph(spark, lines.where(~early), root, dataset=DATASET)
    return root


def class_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load files landed before 16 March 2026, merge the rest, return every cell."""
    return L.catalog_cells(spark, _merged(spark, tables_dir)).select("class", "id", "column", "value")


def class_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells the merge of later files inserts, updates or removes."""
    from triplestack.plans.merge import class_table_changes as changes

    return changes(spark, _merged(spark, tables_dir), dataset=DATASET)


def _daily_merges(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Load the files of the first day and merge those of each later one; the root and the lines with their ``run``."""
    from triplestack.plans.merge_series import merge_series

    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))  # in UTC
    root = new_work_dir(spark, "daily")
    lines = graph_lines(spark, tables_dir).withColumn("run", day.cast("string"))
    days = sorted(r["run"] for r in lines.select("run").distinct().collect())
    merge_series(spark, lines, root, days, dataset=DATASET)
    return root, lines


def class_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog of every version that daily merges leave of the class tables."""
    root, _ = _daily_merges(spark, tables_dir)
    found = list_versions(spark, root).select(
        "version", F.col("run").cast("date").alias("arrived_on"), "operation", F.inline("tables")
    )
    return found.select("version", "arrived_on", "operation", "class", "table_name", "n_subjects", "properties")


def merge_batch_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's merge touched and how many rows it rewrote."""
    from triplestack.plans.merge import batch_costs

    root, lines = _daily_merges(spark, tables_dir)
    found = list_versions(spark, root).select("version", "run").orderBy("version").collect()
    if not found:
        raise ValueError("there are no landed files")
    runs = spark.createDataFrame(found, "version int, run string")
    costs = batch_costs(spark, root, [r["version"] for r in found], lines.join(F.broadcast(runs), "run").drop("run"))
    return runs.select("version", F.col("run").cast("date").alias("arrived_on")).join(costs, "version").withColumnRenamed("version", "batch")


def class_table_retract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files, withdraw the one with the most malformed lines, return every cell."""
    from triplestack.plans.merge import retract_file

    lines = graph_lines(spark, tables_dir)
    root = loaded_root(spark, tables_dir)
    worst = file_load_report(spark, tables_dir).orderBy(F.desc("n_malformed"), "source_file").first()
    if worst is not None:
        retract_file(spark, lines, root, worst["source_file"], dataset=DATASET)
    return L.catalog_cells(spark, root).select("class", "id", "column", "value")


def _route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = ents(spark, tables_dir).where(F.col("class") == F.lit(ROUTE))
    number = T.cleaned_text(F.col("props").getItem("geo.example.org/ont/routeNumber"))
    label = T.cleaned_text(F.col("props").getItem(T.LABEL))
    return e.where(number.rlike("^[0-9]+$")).select(number.try_cast("int").alias("id"), label.alias("name"))


def _tram_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = ents(spark, tables_dir).where(F.col("class") == F.lit(TRAM_STOP))
    code = T.cleaned_text(F.col("props").getItem("geo.example.org/ont/stopCode"))
    return e.where(code.rlike("^S-[0-9]+$")).select(F.substring(code, F.lit(3), F.length(code)).try_cast("int").alias("id"))


def _route_table(spark: SparkSession) -> tuple[str, str]:
    from triplestack.plans.tables import table_create

    work = new_work_dir(spark, "tables")
    db = "ts_" + work.rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work}/db'")
    name = f"{db}.route_labels"
    table_create(spark, name, "id INT, name VARCHAR(64)", f"{work}/route_labels")
    return name, work


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace route_labels with one row per route: number and label."""
    from triplestack.plans.tables import table_overwrite as overwrite

    name, _ = _route_table(spark)
    overwrite(spark, name, _route_rows(spark, tables_dir))
    return spark.table(name)


def table_append_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append tram stop codes to route_labels with only id supplied."""
    from triplestack.plans.tables import table_append, table_overwrite as overwrite

    name, _ = _route_table(spark)
    overwrite(spark, name, _route_rows(spark, tables_dir))
    table_append(spark, name, _tram_codes(spark, tables_dir))
    return spark.table(name)


def table_relocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point route_labels at another folder holding only the overwrite rows."""
    from triplestack.plans.tables import table_append, table_overwrite as overwrite, table_set_location

    name, work = _route_table(spark)
    routes = _route_rows(spark, tables_dir)
    overwrite(spark, name, routes)
    table_append(spark, name, _tram_codes(spark, tables_dir))
    target = f"{work}/relocated"
    routes.select(F.col("id").cast("int"), F.col("name").cast("string")).write.parquet(target)
    table_set_location(spark, name, target)
    return spark.table(name)


# -- learned helpers -----------------------------------------------------------


def untyped_class_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for untyped subjects; the model and its held-out accuracy are saved beside them."""
    from triplestack.operators.learn import untyped_class_prediction as predict

    f = facts(spark, tables_dir, dedupe=False)
    e = G.entities(G.last_statements(f, with_counts=False))
    work = new_work_dir(spark, "class-model")
    predictions, accuracy = predict(f, e, model_path=f"{work}/model")
    spark.createDataFrame([(accuracy,)], "holdout_accuracy double").write.parquet(f"{work}/metrics")
    return predictions


def _entity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    from triplestack.plans.unify import entity_rows, separator_for

    lines = csv_lines(spark, tables_dir)
    folder_of = F.regexp_extract("source_file", "^(.*/)", 1)
    folders = csv_entity_attributes(spark, tables_dir).select(folder_of.alias("folder")).distinct().collect()
    parts = []
    for folder in sorted(r["folder"] for r in folders):
        rows, attributes = entity_rows(lines.where(folder_of == folder), folder, separator_for(folder, CSV_FOLDERS))
        if attributes:
            parts.append(
                rows.select(
                    F.lit(folder).alias("entity"),
                    F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col("`" + a + "`").alias("value")) for a in attributes])).alias("_a"),
                ).select("entity", "_a.attribute", "_a.value")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attribute_property_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely graph property for each tabular attribute."""
    from triplestack.operators.learn import attribute_property_suggestion as suggest
    from triplestack.operators.mapping import distinct_mappings, mapping_pairs

    f = facts(spark, tables_dir, dedupe=False)
    e = G.entities(G.last_statements(f, with_counts=False))
    vocab = G.class_properties(e).select("property").distinct().select(
        "property", short_name(DATASET, F.col("property")).alias("property_name")
    )
    pairs = mapping_pairs(distinct_mappings(mapping_specs(spark, tables_dir)))
    history = pairs.join(vocab, "property_name").select("attribute", "property")
    values = _entity_values(spark, tables_dir)
    attributes = values.select("entity", "attribute").distinct()
    graph_values = G.data_statements(f).where(F.col("object").startswith('"')).select(
        "property", T.cleaned_text(F.col("object")).alias("value")
    )
    return suggest(attributes, values, history, vocab, graph_values)


def _stop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stop files and stop surveys."""
    from triplestack.sources.lines import in_folder
    from triplestack.sources.tabular import csv_scan as scan

    lines = in_folder(csv_lines(spark, tables_dir), "csv/stops/").unionByName(table(spark, tables_dir, "stop_survey_lines"))
    return scan(lines, "csv/", STOP_COLUMNS)


def _stop_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus-Stop subjects with their last coordinates and all their labels; null if they have none."""
    every = facts(spark, tables_dir, dedupe=False)
    stops = ents(spark, tables_dir).where(F.col("class") == F.lit(BUS_STOP))
    labels = (
        every.where((F.col("property") == T.LABEL) & F.col("object").startswith('"'))
        .groupBy("subject")
        .agg(F.collect_set(T.cleaned_text(F.col("object"))).alias("labels"))
    )
    lat, lon = (T.cleaned_text(F.col("props").getItem(f"geo.example.org/ont/{c}")).alias(c) for c in ("lat", "lon"))
    return stops.select("subject", lat, lon).join(labels, "subject", "left")


def csv_graph_entity_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stop files and stop surveys linked to the Bus-Stop subjects they describe."""
    from triplestack.operators.linking import link_places

    return link_places(_stop_records(spark, tables_dir), _stop_subjects(spark, tables_dir))


def stop_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One identity for each bus stop across the graph, the stop files and the stop surveys."""
    from triplestack.operators.registry import place_registry

    def entries(rows: DataFrame, names: Column, **key: Column) -> DataFrame:
        # Subjects come first, so that they name their stop.
        parts = [F.lit("subject" not in key).alias("is_record")]
        parts += [key.get(c, F.lit(None)).cast(t).alias(c) for c, t in (("subject", "string"), ("source_file", "string"), ("line_no", "bigint"))]
        return rows.select(F.struct(*parts).alias("entry"), "lat", "lon", names.alias("names"))

    records = entries(_stop_records(spark, tables_dir), F.array("place"), source_file=F.col("source_file"), line_no=F.col("line_no"))
    subjects = entries(_stop_subjects(spark, tables_dir), F.col("labels"), subject=F.col("subject"))
    record_id = F.concat("place.source_file", F.lit("#"), "place.line_no")
    return place_registry(subjects.unionByName(records)).select(
        "entry.subject", "entry.source_file", "entry.line_no", F.coalesce("place.subject", record_id).alias("stop_id"), "n_entries"
    )
