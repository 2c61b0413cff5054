"""Predefined reports over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Reports that write tables use the store at ``output``, or a scratch store if it is omitted. If ``data_dir``
is a store with an up-to-date fact table, the dashboard views read from that table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.execution import (
    run_concurrently,
    materialize,
    new_scratch_path,
    ensure_parallelism,
)
from larderwatch.plans.lifecycle import create_scratch_store
from larderwatch.reports import dashboard, facts, indicator_files, indicators
from larderwatch.reports.dashboard import DEFAULT_SELECTION, Selection
from larderwatch.reports.indicators import read_indicator_tables
from larderwatch.schemas import ALERT_TABLES, PUBLISHED_TABLES
from larderwatch.sources.landing import write_csv
from larderwatch.sources.store import Overwrite, open_store
from larderwatch.sources.tables import read_published_tables, read_table, read_tables

PESTICIDE_ORIGINS_SELECTION = Selection(
    dimension="origin", years=(2005, 2019), category="alert", hazard="pesticide traces"
)
SINGLE_DESTINATION_SELECTION = Selection(
    dimension="distribution", years=(2000, 2019), category="alert", country="Fennoldia"
)


def _read_instances(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    _, instances = dashboard.read_selection(spark, data_dir, selection)
    return instances


def alert_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table: one row per alert, flagged country with its role, and hazard category."""
    snapshot = facts.build_facts(
        open_store(spark, output).snapshot(), read_published_tables(spark, data_dir)
    )
    return snapshot.read(facts.FACT_TABLE).drop("reference")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    output: str | None = None,
) -> DataFrame:
    """Write the data for every dashboard panel for a selection and return all panels as one DataFrame."""
    return dashboard.read_panels(
        dashboard.refresh_dashboard(data_dir, open_store(spark, output), selection)
    )


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SINGLE_DESTINATION_SELECTION,
) -> DataFrame:
    """Write the fact table and use it to compute every panel, including ranks, for a single-country drill-down."""
    return dashboard.drill_down(
        create_scratch_store(spark, data_dir, PUBLISHED_TABLES), selection
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pre-aggregated instance counts for every dashboard selection, so any map or trend is a lookup."""
    cube_write = Overwrite(
        "dashboard_cube",
        dashboard.build_selection_cube(
            facts.alert_instances(read_published_tables(spark, data_dir))
        ),
    )
    return (
        open_store(spark, output)
        .snapshot()
        .write(cube_write)
        .commit("build dashboard cube")
        .read(cube_write.table)
    )


def country_totals(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank countries by instance count in each of the four country views, including distinct alert counts."""
    return dashboard.rank_countries(_read_instances(spark, data_dir, selection))


def filtered_country_map(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = PESTICIDE_ORIGINS_SELECTION,
) -> DataFrame:
    """Count instances per country for the selected country view, years, category and hazard."""
    return dashboard.totals_by(_read_instances(spark, data_dir, selection), "country")


def hazard_totals(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank hazard categories by instance count, including each category's share."""
    return dashboard.rank_hazards(_read_instances(spark, data_dir, selection))


def country_trend_vs_median(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly instance counts per country, with the median across countries and the overall total."""
    return dashboard.trends_against_median(_read_instances(spark, data_dir, selection))


def product_top_hazard(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the most common hazard category for each product category."""
    return dashboard.top_hazards(_read_instances(spark, data_dir, selection))


def top_hazard_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the alerts with each product category's most common hazard, as a drill-down for the top-hazard table."""
    return dashboard.alerts_with_top_hazard(_read_instances(spark, data_dir, selection))


def country_box_summary(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return box plot statistics and outliers of instances per country, for each country view."""
    return dashboard.country_box_statistics(_read_instances(spark, data_dir, selection))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and hazard filter options in display order, with 'All' first."""
    return dashboard.filter_choices(
        *read_tables(spark, data_dir, "notifications", "notification_hazards")
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that differ only in case or surrounding spaces, which split a country's counts on the map."""
    return dashboard.find_country_spelling_variants(
        read_table(spark, data_dir, "notification_countries")
    )


def load_indicator_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both indicator tables to CSV, load the files into typed tables, and summarize the validation results."""
    tables = read_tables(spark, data_dir, "country_gdp", "youth_tobacco")
    folders = [new_scratch_path(spark, "landing") for _ in tables]
    run_concurrently(
        spark,
        [
            partial(write_csv, ensure_parallelism(df), folder)
            for df, folder in zip(tables, folders)
        ],
    )
    multi_line = any(
        not df.filter(F.concat_ws("", *df.columns).rlike(r"[\r\n]")).isEmpty()
        for df in tables
    )
    loaded = indicator_files.load_indicator_files(
        open_store(spark, output), *folders, multi_line
    )
    return indicator_files.summarize_load(loaded)


def alerts_by_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts per reporting country and year, joined with that year's GDP."""
    return indicators.alerts_by_gdp(
        *read_tables(spark, data_dir, "notifications", "country_gdp")
    )


def smoking_by_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean youth smoking rate per country and year, joined with that year's GDP."""
    return indicators.smoking_by_gdp(
        *read_tables(spark, data_dir, "youth_tobacco", "country_gdp")
    )


def alerts_smoking_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bubble chart and regression mart: alerts and mean tobacco estimate per country and GDP value."""
    return indicators.alerts_smoking_gdp(read_indicator_tables(spark, data_dir))


def alerts_smoking_gdp_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`alerts_smoking_gdp`, but ignore case and trailing spaces in country names, as a case-insensitive SQL collation does."""
    return indicators.alerts_smoking_gdp(
        read_indicator_tables(spark, data_dir).with_loose_names()
    )


def gdp_alert_density(
    spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None
) -> DataFrame:
    """Return a density histogram of alerts by the reporting country's GDP."""
    return indicators.alert_density(
        materialize(alerts_by_gdp(spark, data_dir), "mart"), years
    )


def gdp_smoking_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a probability density histogram of youth smoking by GDP."""
    return indicators.smoking_density(
        materialize(smoking_by_gdp(spark, data_dir), "mart")
    )


def indicator_report(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the three indicator marts and their chart tables, and return the bubble chart data."""
    snapshot = indicators.write_report(
        read_indicator_tables(spark, data_dir), open_store(spark, output), years
    )
    return snapshot.read("country_bubbles")


def indicator_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reporting countries and years the indicator joins drop, and which would match on normalized names."""
    return indicators.join_coverage(read_indicator_tables(spark, data_dir))
