"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads views named after the line tables (``triple_lines``,
``ontology_lines``) and returns the same rows and columns as the Spark query
of the same name.  The files live beside the code that implements them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

FILES = {
    "triples_scan": "sources/sql/valid_statements.sql",
    "triple_listing": "sources/sql/statement_listing.sql",
    "malformed_line_quarantine": "sources/sql/malformed_lines.sql",
    "file_load_report": "sources/sql/file_line_accounts.sql",
    "subject_property_count": "operators/sql/subject_statement_counts.sql",
    "duplicate_triples": "operators/sql/repeated_statements.sql",
    "type_assertions": "operators/sql/type_statements.sql",
    "property_domains": "operators/sql/property_domain_lists.sql",
    "class_list": "operators/sql/chosen_class_sizes.sql",
    "literal_kind_profile": "operators/sql/value_kind_counts.sql",
    "stop_density_grid": "operators/sql/stop_grid_cells.sql",
    "class_hierarchy_closure": "operators/sql/subclass_ancestors.sql",
    "text_scan": "sources/sql/stop_code_fields.sql",
    "ontology_coverage": "operators/sql/declared_and_used_properties.sql",
    "class_table": "operators/sql/bus_stop_cells.sql",
    "load_graph": "operators/sql/class_catalog.sql",
    "stop_city_join": "operators/sql/stop_city_pairs.sql",
    "table_relocate": "operators/sql/relocated_route_labels.sql",
    "domain_violations": "operators/sql/domain_mismatches.sql",
    "most_specific_class": "operators/sql/most_specific_types.sql",
    "load_graph_compat": "plans/sql/legacy_class_cells.sql",
    "frequent_objects": "operators/sql/common_property_values.sql",
    "inferred_types": "operators/sql/stated_and_implied_types.sql",
    "operator_city_service": "operators/sql/operator_service_by_city.sql",
    "property_value_tables": "plans/sql/all_property_values.sql",
    "column_type_inference": "operators/sql/column_datatypes.sql",
}


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return (_HERE / FILES[name]).read_text()
