"""Jobs of many steps: what they read again and again is small and worked out once."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from triplestack.operators import learn, links


def test_class_features_are_worked_out_once(spark):
    # Made-up statements: parks have an area, stops have a code; u1 has no type.
    rows = [(f"s{i}", ("area", "code")[i % 2], '"1"', '"1"') for i in range(60)] + [("u1", "area", '"1"', '"1"')]
    reads = spark.sparkContext.accumulator(0)

    def counted(text: str) -> str:
        reads.add(1)
        return text

    seen = F.udf(counted, StringType()).asNondeterministic()
    facts = spark.createDataFrame(rows, "subject string, property string, object string, raw_object string")
    facts = facts.withColumn("object", seen("object"))
    ents = spark.createDataFrame(
        [(f"s{i}", ("Park", "Stop")[i % 2]) for i in range(60)] + [("u1", "untyped")], "subject string, class string"
    )
    found, accuracy = learn.untyped_class_prediction(facts, ents)
    assert [(r["subject"], r["predicted_class"]) for r in found.collect()] == [("u1", "Park")]
    assert accuracy == 1.0
    assert reads.value <= len(rows)


def test_links_between_nodes_are_numbers(spark):
    rows = [("a", "p", "b"), ("a", "q", "b"), ("b", "p", "b"), ("b", "p", "gone"), ("b", None, "a"), ("c", "p", "a")]
    names, edges = links.numbered_links(spark.createDataFrame(rows, "subject string, property string, object string"))
    assert dict(edges.dtypes) == {"src": "bigint", "dst": "bigint"}
    name = {r["node"]: r["name"] for r in names.collect()}
    assert sorted(name.values()) == ["a", "b", "c"]
    assert sorted((name[r["src"]], name[r["dst"]]) for r in edges.collect()) == [("a", "b"), ("c", "a")]
