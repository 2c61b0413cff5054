"""Laboratory result statistics: measured levels and sampling-to-notification delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.functions.conversions import parse_measured_level
from larderwatch.functions.text import is_non_empty, reporter_name
from larderwatch.operators.quantiles import exact_quantiles
from larderwatch.schemas import PLACEHOLDER_DATE

DELAY_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def result_levels(hazards: DataFrame) -> DataFrame:
    """Count measured, censored ('<', '>') and other results per substance and unit, with quantiles of measured levels."""
    group_cols = ["substance", "units"]
    raw_result = F.col("analytical_result")
    results = hazards.filter(is_non_empty("substance")).select(
        "substance",
        F.coalesce("units", F.lit("")).alias("units"),
        parse_measured_level(raw_result).alias("level"),
        raw_result.rlike(r"\A *[<>]").alias("is_censored"),
    )
    counts = results.groupBy(*group_cols).agg(
        F.count("level").alias("measured_rows"),
        F.count_if("is_censored").alias("censored_rows"),
        (F.count("*") - F.count("level") - F.count_if("is_censored")).alias(
            "other_rows"
        ),
    )
    quantiles = exact_quantiles(
        results,
        group_cols,
        "level",
        {"median_level": 0.5, "p95_level": 0.95, "max_level": 1.0},
    )
    return counts.join(quantiles, group_cols, "left")


def sampling_delays(notifications: DataFrame, hazards: DataFrame) -> DataFrame:
    """Return the number of ``samples`` and percentiles of the sampling-to-notification delay for each reporter.

    Delays are whole days, so a histogram gives exact percentiles while being as compact and mergeable as a sketch.
    """
    sample_counts = (
        hazards.filter(F.col("sampling_date") != PLACEHOLDER_DATE)
        .groupBy("reference", "sampling_date")
        .count()
    )
    dated_alerts = notifications.filter(
        F.col("notification_date") != PLACEHOLDER_DATE
    ).select(
        "reference",
        "notification_date",
        reporter_name(F.col("notification_from")).alias("reporter"),
    )
    reporter_window = Window.partitionBy("reporter")
    delay_histogram = (
        sample_counts.join(dated_alerts.dropna(), "reference")
        .groupBy(
            "reporter", F.datediff("notification_date", "sampling_date").alias("days")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("so_far", F.sum("count").over(reporter_window.orderBy("days")))
        .withColumn("samples", F.sum("count").over(reporter_window))
    )
    percentiles = [
        F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("samples"), F.col("days"))
        ).alias(name)
        for name, percent in DELAY_PERCENTILES.items()
    ]
    return delay_histogram.groupBy("reporter", "samples").agg(*percentiles)
