"""Data marts that join alerts with GDP and youth smoking indicators, and the chart data derived from them.

A row-level join of the three tables would fan out each country's alerts by its tobacco estimates. To avoid this,
each table is pre-aggregated by country and year, and its row counts are kept as weights.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderwatch.functions.conversions import (
    finite_number,
    parse_four_digit_year,
    nan_to_null,
)
from larderwatch.functions.text import normalize_name, reporter_name
from larderwatch.operators.histogram import weighted_histogram
from larderwatch.sources.store import Overwrite, Snapshot, Store
from larderwatch.sources.tables import read_tables

SMOKING_INDICATOR = "Percentage of youth who currently smoke cigarettes"
UNREADABLE_GDP = "unreadable_gdp"

_COUNTRY_YEAR = ["country", "year"]


class IndicatorTables(NamedTuple):
    """The three source tables joined by the marts."""

    notifications: DataFrame
    gdp: DataFrame
    tobacco: DataFrame

    def with_loose_names(self) -> IndicatorTables:
        """Return the tables with normalized country names, so that joins ignore case and trailing spaces.

        The marts label each country with its most frequent spelling in the GDP table, breaking ties by sort order.
        """
        normalized_name = normalize_name(F.col("country_name"))
        display_name = F.mode("country_name", deterministic=True).over(
            Window.partitionBy(normalized_name)
        )
        reporter = F.concat(
            normalize_name(reporter_name(F.col("notification_from"))), F.lit(" (")
        )
        return IndicatorTables(
            self.notifications.withColumn("notification_from", reporter),
            self.gdp.withColumns(
                {"spelling": display_name, "country_name": normalized_name}
            ),
            self.tobacco.withColumn("country", normalize_name(F.col("country"))),
        )


def read_indicator_tables(spark: SparkSession, data_dir: str) -> IndicatorTables:
    """Read the notifications and both indicator tables from a data directory."""
    return IndicatorTables(
        *read_tables(spark, data_dir, "notifications", "country_gdp", "youth_tobacco")
    )


def reporter_and_year(notifications: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and each notification's reporting ``country`` and ``year``."""
    country = reporter_name(F.col("notification_from"))
    return notifications.select(
        *extra_cols, country.alias("country"), F.year("notification_date").alias("year")
    )


def alerts_per_year(notifications: DataFrame) -> DataFrame:
    """Count ``alerts`` by reporting ``country`` and ``year``. References are unique, so no deduplication is needed."""
    return (
        reporter_and_year(notifications)
        .groupBy(*_COUNTRY_YEAR)
        .agg(F.count("*").alias("alerts"))
    )


def _cast_gdp_columns(gdp: DataFrame) -> DataFrame:
    return gdp.select(
        F.col("country_name").alias("country"),
        F.col("spelling" if "spelling" in gdp.columns else "country_name").alias(
            "spelling"
        ),
        parse_four_digit_year(F.col("gdp_year")).alias("year"),
        finite_number(F.col("gdp_value")).alias("gdp_value"),
    )


def _original_country_name() -> Column:
    return F.col("spelling").alias("country")


def _count_rows_per_gdp_value(gdp: DataFrame) -> DataFrame:
    return (
        _cast_gdp_columns(gdp)
        .groupBy(*_COUNTRY_YEAR, "spelling", "gdp_value")
        .agg(F.count("*").alias("gdp_rows"))
    )


def _aggregate_tobacco(tobacco: DataFrame) -> DataFrame:
    value = nan_to_null(F.col("data_value"))
    return tobacco.groupBy("country", F.col("survey_year").alias("year")).agg(
        F.sum(value).alias("value_sum"), F.count(value).alias("value_count")
    )


def unreadable_gdp(gdp: DataFrame) -> DataFrame:
    """Return the GDP rows whose year or value is non-null but fails to parse, with the ``reason``."""
    year = F.col("gdp_year")
    value = F.col("gdp_value")
    reason = F.when(
        year.isNotNull() & parse_four_digit_year(year).isNull(), "bad_year"
    ).when(value.isNotNull() & finite_number(value).isNull(), "bad_value")
    return gdp.withColumn("reason", reason).dropna(subset="reason")


def join_gdp(alert_counts: DataFrame, gdp: DataFrame) -> DataFrame:
    """Join the counts from :func:`alerts_per_year` to the distinct GDP values on country and year."""
    return alert_counts.join(_count_rows_per_gdp_value(gdp), _COUNTRY_YEAR).select(
        _original_country_name(),
        F.col("year").alias("gdp_year"),
        "gdp_value",
        F.col("alerts").alias("num_instances"),
    )


def alerts_by_gdp(notifications: DataFrame, gdp: DataFrame) -> DataFrame:
    """Join each reporting country's yearly alert count to its GDP, dropping unmatched countries and years."""
    return join_gdp(alerts_per_year(notifications), gdp)


def smoking_by_gdp(tobacco: DataFrame, gdp: DataFrame) -> DataFrame:
    """Join each country's yearly mean youth smoking rate to its GDP, ordered by year and country."""
    smoking_totals = _aggregate_tobacco(
        tobacco.filter(F.col("indicator_name") == SMOKING_INDICATOR)
    )
    return (
        smoking_totals.join(_count_rows_per_gdp_value(gdp), _COUNTRY_YEAR)
        .select(
            F.col("year").alias("survey_year"),
            _original_country_name(),
            "gdp_value",
            F.try_divide("value_sum", "value_count").alias("perc_smoke"),
        )
        .orderBy("survey_year", "country", "gdp_value")
    )


def alerts_smoking_gdp(tables: IndicatorTables, by_year: bool = False) -> DataFrame:
    """Compute alert counts and mean tobacco estimates by country, GDP value and, if ``by_year``, ``alert_year``.

    All tobacco indicators are included. The mean equals that of a row-level join of alerts, GDP rows and
    estimates, so years that share a GDP value are each weighted by their alert count times their GDP row count.
    """
    joined_df = (
        alerts_per_year(tables.notifications)
        .join(_count_rows_per_gdp_value(tables.gdp), _COUNTRY_YEAR)
        .join(_aggregate_tobacco(tables.tobacco), _COUNTRY_YEAR)
    )
    weight = F.col("alerts").cast("double") * F.col("gdp_rows")
    year_cols = [F.col("year").alias("alert_year")] if by_year else []
    return joined_df.groupBy(*year_cols, _original_country_name(), "gdp_value").agg(
        F.sum("alerts").alias("num_instances"),
        F.try_divide(
            F.sum(weight * F.col("value_sum")), F.sum(weight * F.col("value_count"))
        ).alias("perc_smoke"),
    )


def alert_density(mart: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Compute a histogram over GDP from the stored :func:`alerts_by_gdp` mart, in alerts per unit of GDP.

    As on the dashboard, the lower bound of ``years`` is exclusive, and None uses the mart's full range.
    """
    year = F.col("gdp_year")
    if years is None:
        in_range = year > mart.agg(F.min(year)).scalar()
    else:
        in_range = (year > min(years)) & (year <= max(years))
    bins = weighted_histogram(mart.filter(in_range), "gdp_value", "num_instances")
    return bins.withColumn(
        "density", F.try_divide("num_instances", F.col("bin_end") - F.col("bin_start"))
    )


def smoking_density(mart: DataFrame) -> DataFrame:
    """Compute a histogram over GDP from the stored :func:`smoking_by_gdp` mart, normalized to an area of 1."""
    bins = weighted_histogram(mart, "gdp_value", "perc_smoke").withColumnRenamed(
        "perc_smoke", "smoke_sum"
    )
    share = F.try_divide("smoke_sum", bins.agg(F.sum("smoke_sum")).scalar())
    return bins.withColumn(
        "density", F.try_divide(share, F.col("bin_end") - F.col("bin_start"))
    )


def country_bubbles(mart: DataFrame) -> DataFrame:
    """Compute unweighted means by country from the :func:`alerts_smoking_gdp` mart, adding log-scaled alert counts."""
    mean_exprs = [
        F.avg(name).alias(name) for name in ("gdp_value", "num_instances", "perc_smoke")
    ]
    country_means = mart.groupBy("country").agg(
        F.count("*").alias("mart_rows"), *mean_exprs
    )
    return country_means.withColumn("log_instances", F.log10("num_instances"))


def write_report(
    tables: IndicatorTables, output: Store, years: tuple[int, int] | None = None
) -> Snapshot:
    """Write the three marts, their chart tables and the unparseable GDP rows in one commit.

    ``years`` is the year range of the alert histogram.
    """
    marts_snapshot = output.snapshot().write(
        Overwrite("alerts_by_gdp", alerts_by_gdp(tables.notifications, tables.gdp)),
        Overwrite("smoking_by_gdp", smoking_by_gdp(tables.tobacco, tables.gdp)),
        Overwrite("alerts_smoking_gdp", alerts_smoking_gdp(tables)),
        Overwrite(UNREADABLE_GDP, unreadable_gdp(tables.gdp)),
    )
    report_snapshot = marts_snapshot.write(
        lambda: Overwrite(
            "gdp_alert_density",
            alert_density(marts_snapshot.read("alerts_by_gdp"), years),
        ),
        lambda: Overwrite(
            "gdp_smoking_density",
            smoking_density(marts_snapshot.read("smoking_by_gdp")),
        ),
        lambda: Overwrite(
            "country_bubbles",
            country_bubbles(marts_snapshot.read("alerts_smoking_gdp")),
        ),
    )
    return report_snapshot.commit("indicator report")


def join_coverage(tables: IndicatorTables) -> DataFrame:
    """Classify how each reporter and year matches each indicator table: 'exact', 'loose' (normalized) or 'none'."""
    normalized_name = normalize_name(F.col("country")).alias("loose")
    coverage = alerts_per_year(tables.notifications).select("*", normalized_name)
    indicators = {
        "gdp_match": _cast_gdp_columns(tables.gdp),
        "tobacco_match": tables.tobacco.withColumnRenamed("survey_year", "year"),
    }
    for match_col, df in indicators.items():
        # Each set stays small: it holds only the variants of one name that differ in case or trailing spaces.
        spellings = df.groupBy(normalized_name, "year").agg(
            F.collect_set("country").alias(match_col)
        )
        match_type = F.when(F.isnull(match_col), "none").when(
            F.array_contains(match_col, F.col("country")), "exact"
        )
        coverage = coverage.join(spellings, ["loose", "year"], "left").withColumn(
            match_col, match_type.otherwise("loose")
        )
    return coverage.select(
        F.col("country").alias("reporter"),
        F.col("year").alias("alert_year"),
        "alerts",
        *indicators,
    )
