"""Trade routes of unsafe goods, from country of origin to country of distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.analysis.findings import countries_by_role
from larderwatch.execution import materialize
from larderwatch.operators.graphs import page_rank
from larderwatch.operators.joins import skew_safe_join
from larderwatch.schemas import DISTRIBUTION, ORIGIN


def _build_routes(countries: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Return each alert's distinct cross-border (origin, destination) pairs, joined with ``lookups``."""
    destinations = countries_by_role(countries, DISTRIBUTION, "destination")
    origins = countries_by_role(countries, ORIGIN, "origin")
    routes = skew_safe_join(
        destinations, origins, *lookups, on=["reference"], sized_by=countries
    )
    return routes.filter(F.col("origin") != F.col("destination"))


def yearly_flows(notifications: DataFrame, countries: DataFrame) -> DataFrame:
    """Count total and serious alerts per year and route, with the route's share of the destination's yearly total."""
    dated_alerts = notifications.filter(F.col("notification_date").isNotNull()).select(
        "reference",
        F.year("notification_date").alias("alert_year"),
        (F.col("risk_decision") == "serious").alias("is_serious"),
    )
    flows = (
        _build_routes(countries, dated_alerts)
        .groupBy("alert_year", "origin", "destination")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if("is_serious").alias("serious_alerts"),
        )
    )
    destination_total = F.sum("alerts").over(
        Window.partitionBy("alert_year", "destination")
    )
    return flows.withColumn("share_of_destination", F.col("alerts") / destination_total)


def rank_sources(countries: DataFrame) -> DataFrame:
    """Score countries as ultimate sources using weighted PageRank over destination-to-origin edges."""
    route_counts = _build_routes(countries).groupBy("destination", "origin").count()
    edges = materialize(route_counts.toDF("source", "target", "weight"), "routes")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "target", "weight", zero, "source", zero, "weight")
    weighted_degrees = (
        edges.select(endpoints.alias("node", "incoming", "outgoing"))
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("weight_as_origin"),
            F.sum("outgoing").alias("weight_as_destination"),
        )
    )
    return (
        page_rank(edges)
        .join(weighted_degrees, "node")
        .withColumnRenamed("node", "country")
    )
