"""Forecast one year of monthly alert counts for each reporter and product category.

Most series are too sparse to estimate their own seasonality or trend. Each series therefore contributes only its
level (an exponentially weighted mean of past years), while seasonality and growth are pooled by product category.
All three are weighted sums, so the model needs only two levels of aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.functions.literals import collection_literal
from larderwatch.functions.text import reporter_name

SERIES = ("reporter", "product_category")
# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.8
# Smoothing pseudo-count, added per month for a category's seasonality and per year for its growth.
PRIOR_ALERTS = 50


def _year_weights(num_years: int) -> tuple[np.ndarray, np.ndarray]:
    """Return weights by age (1 = last year) for estimating the level and next year's trend from yearly counts."""
    age = np.arange(1, num_years + 1)
    level = YEARLY_DECAY**age / np.sum(YEARLY_DECAY**age)
    mean_age = level @ age
    age_variance = level @ (age - mean_age) ** 2
    trend = (
        level * (1 - mean_age * (age - mean_age) / age_variance)
        if num_years > 1
        else level
    )
    return level, trend


def _aggregate_monthly_counts(
    notifications: DataFrame, first_year: int, forecast_year: int
) -> DataFrame:
    """Compute the ``actual`` and ``past`` counts and the weighted ``level`` and ``trend`` per series and month."""

    def weighted_sum(weights: np.ndarray) -> Column:
        # Decimal sums are order-independent, which keeps reruns deterministic.
        return F.sum(
            collection_literal([0, *weights.round(7).tolist()], "array<decimal(8, 7)>")[
                F.col("age")
            ]
        )

    level, trend = map(weighted_sum, _year_weights(forecast_year - first_year))
    alerts = notifications.select(
        reporter_name(F.col("notification_from")).alias("reporter"),
        "product_category",
        (forecast_year - F.year("notification_date")).alias("age"),
        F.month("notification_date").alias("month"),
    )
    return (
        alerts.dropna()
        .filter(F.col("age").between(0, forecast_year - first_year))
        .groupBy(*SERIES, "month")
        .agg(
            F.count_if(F.col("age") == 0).alias("actual"),
            F.count_if(F.col("age") > 0).alias("past"),
            level.alias("level"),
            trend.alias("trend"),
        )
    )


def _sum_by_month(column: str) -> Column:
    """Aggregate ``column`` into an array of twelve monthly sums, from January to December."""
    return F.array(
        *(F.expr(f"sum(if(month = {month}, {column}, 0))") for month in range(1, 13))
    )


def forecast_months(
    notifications: DataFrame, first_year: int, forecast_year: int
) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts per month of ``forecast_year`` for series seen since ``first_year``."""
    if forecast_year <= first_year:
        raise ValueError("a forecast needs at least one earlier year to learn from")
    monthly_counts = materialize(
        _aggregate_monthly_counts(notifications, first_year, forecast_year), "months"
    )
    level = F.sum("level").cast("double")
    trend = F.sum("trend").cast("double")
    category_stats = monthly_counts.groupBy("product_category").agg(
        _sum_by_month("past").alias("past_by_month"),
        F.sum("past").alias("past"),
        ((trend + PRIOR_ALERTS) / (level + PRIOR_ALERTS)).alias("growth"),
    )
    series_stats = monthly_counts.groupBy(*SERIES).agg(
        level.alias("level"),
        F.sum("past").alias("seen"),
        _sum_by_month("actual").alias("actuals"),
    )
    seasonality = (F.col("past_by_month")[F.col("place")] + PRIOR_ALERTS) / (
        F.col("past") + 12 * PRIOR_ALERTS
    )
    return (
        series_stats.filter(F.col("seen") > 0)
        .join(category_stats, "product_category")
        .select("*", F.posexplode("actuals").alias("place", "actual"))
        .select(
            *SERIES,
            F.make_date(F.lit(forecast_year), F.col("place") + 1, F.lit(1)).alias(
                "month_start"
            ),
            "actual",
            (F.col("level") * F.greatest("growth", F.lit(0.0)) * seasonality).alias(
                "forecast"
            ),
        )
    )
