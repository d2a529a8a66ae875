"""Turn RDF graphs and tabular files into queryable Parquet tables with Spark.

The package reads N-Triples statements, gives every subject one class, and
stores one wide table per class (a row per subject, a column per property),
with source provenance on every cell.  It also maps CSV entities onto the
graph's classes, converts CSV and JSON-lines files to Parquet, and profiles
graphs.  Every operator is a function from DataFrames to DataFrames built on
the DataFrame API, so Catalyst plans and distributes the work.

Subpackages:

* ``functions`` -- column expressions: term grammar, term cleaning, names.
* ``sources``   -- readers for line tables, triples, CSV, text and JSON lines.
* ``operators`` -- graph, ontology, link, profiling, estimation and mapping
  operators.
* ``plans``     -- multi-step jobs that write tables: graph load, merge,
  exports, conversions and table statements.
* ``streaming`` -- Structured Streaming versions of the graph load.
"""

__version__ = "0.1.0"
