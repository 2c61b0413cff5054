"""Recurrence analysis: hazard spikes, repeat alerts and incident grouping.

Alerts are pre-aggregated by day or month before any window function runs, so the size of a window partition is
bounded by the date range, even when the data is skewed towards one origin and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.analysis.findings import countries_by_role, origin_findings
from larderwatch.execution import materialize
from larderwatch.functions.text import is_non_empty
from larderwatch.operators.graphs import connected_components
from larderwatch.operators.joins import skew_safe_join
from larderwatch.schemas import ORIGIN, Alerts

BASELINE_MONTHS = 12


def monthly_spikes(
    alerts: Alerts, min_alerts: int = 5, spike_factor: float = 3
) -> DataFrame:
    """Compare monthly alert counts per origin and hazard category with the mean of the preceding 12 months.

    A month is a ``spike`` if its count is at least ``min_alerts`` and exceeds ``spike_factor`` times that ``baseline``.
    """
    alert_months = alerts.notifications.select(
        "reference", F.trunc("notification_date", "month").alias("month_start")
    )
    counts = (
        origin_findings(
            alerts.countries, alerts.hazards, "hazard_category", alert_months.dropna()
        )
        .groupBy("origin", "hazard_category", "month_start")
        .agg(F.count("*").alias("alerts"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    baseline_window = (
        Window.partitionBy("origin", "hazard_category")
        .orderBy(month_index)
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    is_spike = (F.col("alerts") >= min_alerts) & (
        F.col("alerts") * BASELINE_MONTHS > spike_factor * F.col("earlier")
    )
    return counts.withColumn(
        "earlier", F.zeroifnull(F.sum("alerts").over(baseline_window))
    ).select(
        *counts.columns,
        (F.col("earlier") / BASELINE_MONTHS).alias("baseline"),
        is_spike.alias("spike"),
    )


def repeat_reports(
    notifications: DataFrame, countries: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """For each alert and origin, return the recent alert count and days since the last alert for that origin and category."""
    dated_alerts = notifications.select(
        "reference", "product_category", "notification_date"
    ).dropna()
    reports = countries_by_role(countries, ORIGIN, "origin").join(
        dated_alerts, "reference"
    )
    reports = materialize(reports.filter(is_non_empty("product_category")), "reports")
    key_cols = ["origin", "product_category", "notification_date"]
    day_window = Window.partitionBy("origin", "product_category").orderBy("day_no")
    daily_stats = (
        reports.groupBy(*key_cols)
        .agg(F.count("*").alias("alerts"))
        .withColumn("day_no", F.unix_date("notification_date"))
        .select(
            *key_cols,
            F.zeroifnull(
                F.sum("alerts").over(day_window.rangeBetween(-lookback_days, -1))
            ).alias("prior_alerts"),
            (F.col("day_no") - F.lag("day_no").over(day_window)).alias(
                "days_since_previous"
            ),
        )
    )
    return skew_safe_join(reports, daily_stats, on=key_cols).select(
        "reference", *daily_stats.columns
    )


def _assign_episodes(alerts: Alerts, max_gap_days: int) -> DataFrame:
    """Sessionize alerts into episodes per product, origin and substance, splitting on gaps over ``max_gap_days``.

    An ``episode`` is identified by its smallest reference. Linking alerts to that id gives the same connectivity
    as linking them pairwise, with only one edge per alert in each episode.
    """
    group_cols = ["product", "origin", "substance"]
    dated_alerts = alerts.notifications.select(
        "reference", "product", F.unix_date("notification_date").alias("day")
    )
    reports = origin_findings(
        alerts.countries,
        alerts.hazards,
        "substance",
        dated_alerts.dropna().filter(is_non_empty("product")),
    )
    reports = materialize(reports, "reports")
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    episode_window = Window.partitionBy(*group_cols, "gaps")
    episode_days = (
        reports.groupBy(*group_cols, "day")
        .agg(F.min("reference").alias("first"), F.count("*").alias("alerts"))
        .withColumn(
            "after_gap", F.col("day") - F.lag("day").over(day_window) > max_gap_days
        )
        .withColumn("gaps", F.count_if("after_gap").over(day_window))
        .withColumns(
            {
                "episode": F.min("first").over(episode_window),
                "size": F.sum("alerts").over(episode_window),
            }
        )
        .filter(F.col("size") > 1)
        .select(*group_cols, "day", "episode")
    )
    return skew_safe_join(reports, episode_days, on=[*group_cols, "day"]).select(
        "reference", "episode"
    )


def group_incidents(alerts: Alerts, max_gap_days: int = 14) -> DataFrame:
    """Return each notification's incident id (the incident's smallest reference), incident size and date range.

    Two alerts are linked if they have the same product, share an origin and a substance, and are at most
    ``max_gap_days`` apart. An incident is a connected component of the resulting graph.
    """
    components = connected_components(
        _assign_episodes(alerts, max_gap_days).toDF("node", "neighbour")
    )
    alert_dates = alerts.notifications.select("reference", "notification_date")
    linked_alerts = materialize(
        alert_dates.join(components.toDF("reference", "component"), "reference"),
        "linked",
    )
    incidents = linked_alerts.groupBy("component").agg(
        F.min("reference").alias("incident"),
        F.count("*").alias("incident_size"),
        F.min("notification_date").alias("first_date"),
        F.max("notification_date").alias("last_date"),
    )
    alert_incidents = skew_safe_join(
        linked_alerts.select("reference", "component"), incidents, on=["component"]
    )
    return alert_dates.join(alert_incidents, "reference", "left").select(
        "reference",
        F.coalesce("incident", "reference").alias("incident"),
        F.coalesce("incident_size", F.lit(1)).alias("incident_size"),
        F.coalesce("first_date", "notification_date").alias("first_date"),
        F.coalesce("last_date", "notification_date").alias("last_date"),
    )
