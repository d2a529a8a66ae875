"""Who serves which places: stops, routes and operators by city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.operators import graph as G


def operator_city_service(last: DataFrame, facts: DataFrame, vocabulary: str) -> DataFrame:
    """Stops, routes and accessible stops by operator and city, with totals where either is null.

    An operator serves the stops of its routes.  All links count, not only the last of
    a property; each stop and route counts once in every row, totals too.  ``last`` is
    the result of :func:`~triplestack.operators.graph.last_statements` for ``facts``,
    and ``vocabulary`` the prefix of the classes and properties.
    """
    typed = last.where(F.col("property").isNull()).select("subject", F.col("object").alias("class"))

    def members(name: str, *classes: str) -> DataFrame:
        return typed.where(F.col("class").isin([vocabulary + c for c in classes])).select(F.col("subject").alias(name))

    def links(source: str, link: str, target: str) -> DataFrame:
        found = G.data_statements(facts).where(F.col("property") == vocabulary + link)
        return found.select(F.col("subject").alias(source), F.col("object").alias(target)).distinct()

    stops = members("stop", "Bus-Stop", "Tram-Stop")
    located = links("stop", "locatedIn", "city").join(members("city", "City"), "city", "left_semi").join(stops, "stop", "left_semi")
    operated = links("route", "operatedBy", "operator").join(members("operator", "Operator"), "operator", "left_semi")
    operated = operated.join(members("route", "Route"), "route", "left_semi")
    wheelchair = last.where((F.col("property") == vocabulary + "wheelchair") & (T.cleaned_text(F.col("object")) == "true"))
    served = (
        links("stop", "servedBy", "route")
        .join(operated, "route")
        .join(located, "stop")
        .join(wheelchair.select(F.col("subject").alias("stop"), F.col("subject").alias("accessible")), "stop", "left")
    )
    return served.cube("operator", "city").agg(
        F.countDistinct("stop").alias("n_stops"),
        F.countDistinct("route").alias("n_routes"),
        F.countDistinct("accessible").alias("n_accessible"),
    )
