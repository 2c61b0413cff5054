"""Pairwise association rules for substances that co-occur in alerts.

Pairs are not enumerated per alert. Narrow alerts are first aggregated into distinct substance sets, weighted by alert
count. Wide alerts generate no pairs on their own: minimum support is two, so a qualifying pair occurs either in a
narrow alert or in the intersection of two wide alerts, where every pair already meets that minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.analysis.findings import distinct_hazard_values
from larderwatch.execution import materialize, materialize_with_count
from larderwatch.operators.joins import skew_safe_join

# Alerts with more substances than this are treated as wide. The threshold does not affect the result.
WIDE_ALERT_THRESHOLD = 256


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a sorted array into one row per pair of elements, preserving their order within each pair."""
    exploded = df.select("*", F.posexplode(array_col).alias("_place", first_col))
    remaining = F.slice(array_col, F.col("_place") + 2, F.size(array_col))
    return exploded.withColumn(second_col, F.explode(remaining)).drop(
        "_place", array_col
    )


def _count_narrow_alert_pairs(items: DataFrame) -> DataFrame:
    itemsets = items.groupBy("reference").agg(
        F.sort_array(F.collect_list("substance")).alias("substances")
    )
    itemset_counts = (
        itemsets.filter(F.size("substances") > 1)
        .groupBy("substances")
        .agg(F.count("*").alias("ordinary"))
    )
    return _explode_pairs(itemset_counts, "substances", "substance", "companion")


def _pairs_in_overlaps(substance_stats: DataFrame) -> DataFrame:
    overlaps = _explode_pairs(
        substance_stats.select("substance", "wide_alerts"),
        "wide_alerts",
        "one",
        "other",
    )
    pairs = skew_safe_join(
        overlaps,
        overlaps.withColumnRenamed("substance", "companion"),
        on=["one", "other"],
    )
    return pairs.filter("substance < companion").select(
        "substance", "companion", F.lit(0).alias("ordinary")
    )


def substance_pairs(
    hazards: DataFrame, min_alerts: int = 2, wide_threshold: int = WIDE_ALERT_THRESHOLD
) -> DataFrame:
    """Return ordered substance pairs that co-occur in at least ``min_alerts`` (>= 2) alerts, with confidence and lift."""
    if min_alerts < 2:
        raise ValueError("an association needs at least two alerts")
    items = materialize(distinct_hazard_values(hazards, "substance"), "substances")
    alert_sizes, alert_count = materialize_with_count(
        items.groupBy("reference").count(), "alert-sizes"
    )
    wide_alerts = alert_sizes.filter(F.col("count") > wide_threshold).select(
        "reference", F.col("reference").alias("wide")
    )
    items = skew_safe_join(items, wide_alerts, on=["reference"], how="left")
    agg_exprs = F.count("*").alias("alerts"), F.sort_array(
        F.collect_list("wide")
    ).alias("wide_alerts")
    substance_stats = materialize(
        items.groupBy("substance").agg(*agg_exprs), "substance-counts"
    )

    both_directions = F.stack(
        F.lit(2), "substance", "companion", "companion", "substance"
    ).alias("substance", "companion")
    pairs = (
        _count_narrow_alert_pairs(items.filter(F.isnull("wide")))
        .unionByName(_pairs_in_overlaps(substance_stats))
        .groupBy("substance", "companion")
        .agg(F.sum("ordinary").alias("ordinary"))
        .select(both_directions, "ordinary")
    )
    support_count = F.col("ordinary") + F.size(
        F.array_intersect("wide_alerts", "companion_wide_alerts")
    )
    confidence = support_count / F.col("alerts")
    return (
        pairs.join(substance_stats, "substance")
        .join(
            substance_stats.toDF(
                "companion", "companion_alerts", "companion_wide_alerts"
            ),
            "companion",
        )
        .filter(support_count >= min_alerts)
        .select(
            "substance",
            "companion",
            support_count.alias("alerts_together"),
            confidence.alias("confidence"),
            (confidence * alert_count / F.col("companion_alerts")).alias("lift"),
        )
    )
