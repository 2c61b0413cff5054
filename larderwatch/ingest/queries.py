"""Predefined ingest queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.execution import materialize, ensure_parallelism
from larderwatch.functions.conversions import iso_date
from larderwatch.ingest import documents, inspection, listing, revisions
from larderwatch.schemas import NOTIFICATION_FIELDS
from larderwatch.sources.store import Overwrite, open_store
from larderwatch.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "listing_pages"))


def _downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "alert_documents"))


def _parsed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(_downloads(spark, data_dir), children=())


def listing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert link on the listing pages, numbered in document order."""
    links = listing.extract_page_links(_pages(spark, data_dir))
    return links.select("page_id", "crawl_id", "start_row", "link_no", "reference")


def listing_seek_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's seek date: its third-newest date, which tolerates two recent outliers."""
    return listing.seek_dates(_pages(spark, data_dir))


def listing_page_window(
    spark: SparkSession,
    data_dir: str,
    min_date: str = "2020-01-01",
    max_date: str = "2021-02-01",
) -> DataFrame:
    """Return the listing pages needed to load a date range."""
    window = listing.DateWindow(iso_date(min_date), iso_date(max_date))
    page_index = materialize(
        listing.build_page_index(_pages(spark, data_dir)), "places"
    )
    return listing.pages_in_windows(page_index, [window]).select(
        "page_id", "crawl_id", "start_row", "seek_date"
    )


def listing_new_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed but unpublished alerts with their load status: 'ready', 'failed' or 'unfetched'."""
    notifications = read_table(spark, data_dir, "notifications")
    return listing.unpublished_references(
        _pages(spark, data_dir), _parsed_details(spark, data_dir), notifications
    )


def document_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid downloads with their raw XML in ``rejected_documents``, and return the rejection reasons."""
    overwrite = Overwrite(
        "rejected_documents", documents.rejected(_parsed_details(spark, data_dir))
    )
    snapshot = (
        open_store(spark, output)
        .snapshot()
        .write(overwrite)
        .commit("set aside rejected documents")
    )
    return snapshot.read(overwrite.table).select("fetch_id", "reference", "reason")


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned notification fields of every valid download, leaving dates as strings."""
    return documents.filter_accepted(_parsed_details(spark, data_dir)).select(
        "fetch_id", "reference", *NOTIFICATION_FIELDS
    )


def _parse_children(
    spark: SparkSession, data_dir: str, kind: str, output: str | None
) -> DataFrame:
    parsed = documents.parse_documents(_downloads(spark, data_dir), children=[kind])
    child_rows = materialize(
        documents.explode_child_rows(documents.filter_accepted(parsed), kind), kind
    )
    overwrite = Overwrite(
        f"incomplete_{kind}", child_rows.filter(~F.col("complete")).drop("complete")
    )
    open_store(spark, output).snapshot().write(overwrite).commit(
        f"set aside incomplete {kind}"
    )
    return child_rows.filter("complete").drop("complete")


def parse_hazards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the hazards of every valid download. Rows missing a child tag go to the ``incomplete_hazards`` table."""
    return _parse_children(spark, data_dir, "hazards", output)


def parse_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the flagged countries of every valid download. Rows missing a child tag go to ``incomplete_countries``."""
    return _parse_children(spark, data_dir, "countries", output)


def detail_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which detail tags occur in the documents and when they first appeared, to detect schema drift."""
    return inspection.profile_tags(_downloads(spark, data_dir))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid downloads that silently lose part of a text field, type or country role during cleaning."""
    return inspection.cleaning_losses(_downloads(spark, data_dir))


def listing_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's failed, duplicate and missing pages, to identify crawls that need a rerun."""
    return inspection.crawl_health(_pages(spark, data_dir))


def download_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts whose latest download failed, with the consecutive failure count and next retry time."""
    return revisions.build_retry_queue(_parsed_details(spark, data_dir))


def stale_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published alerts that are stale compared with their latest valid download."""
    notifications = read_table(spark, data_dir, "notifications")
    return revisions.find_stale_alerts(
        documents.filter_accepted(_parsed_details(spark, data_dir)), notifications
    )


def alert_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each alert's status, action and risk history from its repeated downloads."""
    return revisions.build_version_history(
        documents.filter_accepted(_parsed_details(spark, data_dir))
    )
