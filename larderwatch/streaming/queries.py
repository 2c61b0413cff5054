"""Entry points that run the streaming jobs on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query replays its input: the source table is landed as files in arbitrary event-time order, the job processes
them in several micro-batches, and its output table is read from a scratch store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larderwatch.execution import run_concurrently, new_scratch_path, ensure_parallelism
from larderwatch.plans.lifecycle import (
    CURRENT_DOCUMENTS,
    published,
    create_scratch_store,
)
from larderwatch.plans.queries import HEADLINE_COLUMNS
from larderwatch.schemas import LANDED_TABLES, PUBLISHED_TABLES
from larderwatch.sources.landing import replay_as_stream
from larderwatch.sources.store import open_store
from larderwatch.sources.tables import read_table, read_tables
from larderwatch.streaming import live_totals, loading, monitors


def _read_table_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = ensure_parallelism(read_table(spark, data_dir, table))
    return replay_as_stream(df, new_scratch_path(spark, "landing")).read(spark, table)


def stream_listed_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listing pages and return the download queue, with one row per unpublished reference."""
    pages = _read_table_as_stream(spark, data_dir, "listing_pages")
    job = loading.queue_downloads(pages, read_table(spark, data_dir, "notifications"))
    return job.catch_up(open_store(spark)).read(loading.DOWNLOAD_QUEUE_TABLE)


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads and return instance and alert counts per country and year, excluding superseded versions."""
    job = live_totals.country_totals(
        _read_table_as_stream(spark, data_dir, "alert_documents")
    )
    return job.catch_up(open_store(spark)).read(live_totals.COUNTRY_TOTALS_TABLE)


def stream_alerts_by_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged notifications as upserts and return the alerts-by-GDP mart."""
    staged = _read_table_as_stream(spark, data_dir, "staged_notifications")
    job = live_totals.alerts_by_gdp(
        staged, *read_tables(spark, data_dir, "notifications", "country_gdp")
    )
    return job.catch_up(open_store(spark)).read(live_totals.GDP_MART_TABLE)


def stream_risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that were not initially rated serious but were later escalated to serious."""
    job = monitors.risk_escalations(
        _read_table_as_stream(spark, data_dir, "alert_documents")
    )
    return job.catch_up(open_store(spark)).read(monitors.RISK_ESCALATIONS_TABLE)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of downloads, fetch failures and invalid documents."""
    job = monitors.fetch_health(
        _read_table_as_stream(spark, data_dir, "alert_documents")
    )
    return job.catch_up(open_store(spark)).read(monitors.FETCH_HEALTH_TABLE)


def stream_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's listed alerts with their first download, flagged overdue if there was none within a week."""
    stream_readers = [
        partial(_read_table_as_stream, spark, data_dir, table)
        for table in LANDED_TABLES
    ]
    job = monitors.fetch_delays(*run_concurrently(spark, stream_readers))
    return job.catch_up(open_store(spark)).read(monitors.FETCH_DELAYS_TABLE)
