"""Built-in analysis queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larderwatch.analysis import (
    alert_sketches,
    associations,
    dossiers,
    findings,
    laboratory,
    recurrence,
    routes,
)
from larderwatch.execution import new_scratch_path
from larderwatch.sources.landing import write_json_lines
from larderwatch.sources.store import Overwrite, open_store
from larderwatch.sources.tables import read_published_tables, read_table, read_tables


def alert_dossiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each alert with its hazards, origins and destinations as JSON Lines to the new directory ``output``."""
    records = dossiers.build_dossiers(read_published_tables(spark, data_dir))
    output_dir = output or new_scratch_path(spark, "dossiers")
    write_json_lines(records, output_dir)
    return spark.read.schema(records.schema).json(output_dir, mode="FAILFAST")


def origin_distribution_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per year for each route from a country of origin to a country of distribution."""
    return routes.yearly_flows(
        *read_tables(spark, data_dir, "notifications", "notification_countries")
    )


def source_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries as ultimate sources of unsafe goods using PageRank over destination-to-origin edges."""
    return routes.rank_sources(read_table(spark, data_dir, "notification_countries"))


def hazard_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly alerts per origin and hazard category, flagging spikes against the trailing 12-month mean."""
    return recurrence.monthly_spikes(read_published_tables(spark, data_dir))


def repeat_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, count the alerts with the same product category and origin in the preceding 365 days."""
    return recurrence.repeat_reports(
        *read_tables(spark, data_dir, "notifications", "notification_countries")
    )


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents by linking those that share a product, origin and substance and are close in time."""
    return recurrence.group_incidents(read_published_tables(spark, data_dir))


def analytical_result_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text laboratory results and compute the median, p95 and maximum level per substance and unit."""
    return laboratory.result_levels(read_table(spark, data_dir, "notification_hazards"))


def substance_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substances that co-occur in alerts, as a guide to what else to test for."""
    return associations.substance_pairs(
        read_table(spark, data_dir, "notification_hazards")
    )


def approx_sampling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the days between sampling and notification for each reporting country."""
    return laboratory.sampling_delays(
        *read_tables(spark, data_dir, "notifications", "notification_hazards")
    )


def approx_frequent_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of origin, product and substance that make up at least 0.02% of all findings."""
    return findings.frequent_findings(
        read_published_tables(spark, data_dir)
    ).withColumnRenamed("findings", "approx_findings")


def approx_distinct_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per country and hazard category, and estimate distinct alert counts from the sketches."""
    countries, hazards = read_tables(
        spark, data_dir, "notification_countries", "notification_hazards"
    )
    overwrite = Overwrite(
        alert_sketches.SKETCH_TABLE,
        alert_sketches.build_alert_sketches(countries, hazards),
    )
    snapshot = (
        open_store(spark, output).snapshot().write(overwrite).commit("sketch alerts")
    )
    return alert_sketches.estimate_rollups(snapshot.read(overwrite.table))
