"""Entry points for running models on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Models that write tables use the store at ``output``, or a scratch store if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larderwatch.models import (
    country_clusters,
    forecast,
    gdp_regression,
    hazard_category,
    risk,
)
from larderwatch.reports.indicators import read_indicator_tables
from larderwatch.sources.store import open_store
from larderwatch.sources.tables import read_table, read_tables


def gdp_regression_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress GDP on alerts and youth smoking without an intercept, write the summary and return its coefficients."""
    return gdp_regression.write_report(
        read_indicator_tables(spark, data_dir), open_store(spark, output)
    ).coefficients


def gdp_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit statistics and residual tests of the regression without an intercept."""
    return gdp_regression.summarize(
        read_indicator_tables(spark, data_dir)
    ).statistics.drop(*gdp_regression.P_VALUES)


def gdp_regression_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression with an intercept and return each observation's fitted value and residual."""
    return gdp_regression.score_with_intercept(read_indicator_tables(spark, data_dir))


def gdp_regression_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression separately for each year to check whether the relationship is stable."""
    return gdp_regression.fit_by_year(read_indicator_tables(spark, data_dir))


def gdp_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression with leave-one-country-out cross-validation."""
    return gdp_regression.leave_one_country_out(read_indicator_tables(spark, data_dir))


def gdp_regression_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regression with Huber loss to limit the influence of a few very large economies."""
    return gdp_regression.fit_robust_regression(read_indicator_tables(spark, data_dir))


def risk_decision_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the risk classifier and score all alerts, including undecided ones. Save the model and its metrics."""
    notifications, hazards = read_tables(
        spark, data_dir, "notifications", "notification_hazards"
    )
    snapshot = risk.train_and_score(notifications, hazards, open_store(spark, output))
    return snapshot.read(risk.SCORE_TABLE).drop("is_serious")


def hazard_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a hazard category for each alert from its subject. Save the rules and their metrics."""
    notifications, hazards = read_tables(
        spark, data_dir, "notifications", "notification_hazards"
    )
    snapshot = hazard_category.train_and_suggest(
        notifications, hazards, open_store(spark, output)
    )
    suggestions = snapshot.read(hazard_category.SUGGESTION_TABLE)
    return suggestions.select(
        "reference", "split_name", "label", "predicted", "confidence"
    )


def country_hazard_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster origin countries by the distribution of hazards found in their products."""
    countries, hazards = read_tables(
        spark, data_dir, "notification_countries", "notification_hazards"
    )
    return country_clusters.cluster_countries(countries, hazards, clusters)


def monthly_alert_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 1997,
    forecast_year: int = 2019,
) -> DataFrame:
    """Return one year of forecast and actual monthly alert counts for each reporter and product category."""
    return forecast.forecast_months(
        read_table(spark, data_dir, "notifications"), first_year, forecast_year
    )
