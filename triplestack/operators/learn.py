"""Learned helpers: class prediction for untyped subjects, mapping suggestions and record linking.

All three are Spark jobs: features come from aggregations, candidates from
equi-joins on blocking keys (never all pairs), and the classifier is Spark
MLlib's naive Bayes on sparse count vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.operators import graph as G
from triplestack.session import stored

HOLDOUT_BUCKETS = 5


def subject_features(facts: DataFrame) -> DataFrame:
    """Per subject, the set of feature tokens of its own data statements (never its identifier).

    Tokens: the property; for links, the property with the target's path (the
    IRI without its last segment); for literals, the property with the
    literal's kind and datatype.  Tokens are deduplicated per subject by a
    partial aggregation before they are collected, so a hub subject yields
    one row per distinct token.
    """
    data = G.data_statements(facts)
    raw = F.col("raw_object")
    kind = T.object_kind(raw)
    target_path = F.regexp_extract(F.col("object"), r"^(.*)/[^/]*$", 1)
    detail = (
        F.when(kind == "iri", F.concat(F.lit("link:"), target_path))
        .when(kind == "typed", F.concat(F.lit("typed:"), F.coalesce(T.datatype_iri(raw), F.lit(""))))
        .otherwise(F.concat(F.lit("lit:"), kind))
    )
    tokens = data.select(
        "subject",
        F.explode(F.array(F.concat(F.lit("p:"), F.col("property")), F.concat(F.lit("pv:"), F.col("property"), F.lit("|"), detail))).alias("token"),
    )
    return tokens.groupBy("subject", "token").agg(F.lit(1).alias("_")).groupBy("subject").agg(
        F.collect_list("token").alias("tokens")
    )


def holdout(subject: Column) -> Column:
    """True for the held-out fifth of subjects, chosen by a hash of the subject."""
    return F.pmod(F.xxhash64(subject), F.lit(HOLDOUT_BUCKETS)) == 0


def train_class_model(labelled: DataFrame) -> PipelineModel:
    """Fit token counts plus multinomial naive Bayes on ``(tokens, class)`` rows."""
    estimator = Pipeline(
        stages=[
            StringIndexer(inputCol="class", outputCol="label", handleInvalid="skip"),
            CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=1.0, vocabSize=2**31 - 1),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )
    model = estimator.fit(labelled)
    labels = model.stages[0].labels
    # The label indexer is only needed for training; scoring rows have no class.
    return PipelineModel(
        stages=model.stages[1:] + [IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)]
    )


def untyped_class_prediction(facts: DataFrame, ents: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Predict a class for every untyped subject; return predictions and held-out accuracy.

    Typed subjects are split by subject hash: four fifths train the model and
    one fifth measures accuracy.  The final model is trained on the training
    part and saved to ``model_path`` for reuse.  Predictions never change the
    stored tables.
    """
    # Fitting and scoring read the features many times; they are worked out once.
    labelled = stored(ents.select("subject", "class").join(subject_features(facts), "subject", "left"), "class-features")
    typed = labelled.where((F.col("class") != F.lit(T.UNTYPED)) & F.col("tokens").isNotNull())
    train = typed.where(~holdout(F.col("subject")))
    test = typed.where(holdout(F.col("subject")))
    model = train_class_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored_test = model.transform(test)
    acc_row = scored_test.agg(F.avg((F.col("predicted_class") == F.col("class")).cast("double"))).first()
    accuracy = float(acc_row[0]) if acc_row and acc_row[0] is not None else float("nan")
    # An untyped subject without data statements gets no features; it is scored on an empty set.
    to_score = labelled.where(F.col("class") == F.lit(T.UNTYPED)).select(
        "subject", F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens"), F.lit(None).cast("string").alias("class")
    )
    scored = model.transform(to_score)
    predictions = scored.select(
        "subject",
        "predicted_class",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return predictions, accuracy


def normalise_name(text: Column) -> Column:
    """Lower case, trimmed, inner runs of white space as one space, punctuation dropped."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N} ]", " "), r"\s+", " "))


def attribute_property_suggestion(
    attributes: DataFrame, values: DataFrame, history: DataFrame, vocab: DataFrame, graph_values: DataFrame
) -> DataFrame:
    """Rank graph properties for each tabular attribute and keep the best.

    * ``attributes``: (entity, attribute)
    * ``values``: (entity, attribute, value) sample-free: every value
    * ``history``: (attribute, property) pairs from saved mappings
    * ``vocab``: (property, property_name) of the graph
    * ``graph_values``: (property, value) literal texts of the graph

    Candidates come from three equi-joins: the same attribute name in saved
    mappings, an attribute name equal to a property's short name, and shared
    normalised values.  Each source adds to a score; the best property per
    attribute wins, ties broken by property.
    """
    attr_key = attributes.select("entity", "attribute", normalise_name(F.col("attribute")).alias("key"))
    hist = (
        history.select(normalise_name(F.col("attribute")).alias("key"), "property")
        .groupBy("key", "property")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_history = attr_key.join(hist, "key").select("entity", "attribute", "property", F.lit(3.0).alias("score"), F.lit("history").alias("evidence"))
    prop_key = vocab.select("property", normalise_name(F.substring_index(F.col("property_name"), ":", -1)).alias("key")).distinct()
    by_name = attr_key.join(prop_key, "key").select("entity", "attribute", "property", F.lit(2.0).alias("score"), F.lit("name").alias("evidence"))
    attr_values = values.where(F.col("value").isNotNull()).select("entity", "attribute", normalise_name(F.col("value")).alias("v")).distinct()
    n_attr_values = attr_values.groupBy("entity", "attribute").agg(F.count(F.lit(1)).alias("n"))
    prop_values = graph_values.select("property", normalise_name(F.col("value")).alias("v")).distinct()
    overlap = (
        attr_values.join(prop_values, "v")
        .groupBy("entity", "attribute", "property")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(n_attr_values, ["entity", "attribute"])
        .select("entity", "attribute", "property", (F.col("shared") / F.col("n")).alias("score"), F.lit("values").alias("evidence"))
    )
    scored = (
        by_history.unionByName(by_name)
        .unionByName(overlap)
        .groupBy("entity", "attribute", "property")
        .agg(F.sum("score").alias("score"), F.array_sort(F.collect_set("evidence")).alias("evidence"))
    )
    best = Window.partitionBy("entity", "attribute").orderBy(F.col("score").desc(), F.col("property"))
    return scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")
