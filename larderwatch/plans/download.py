"""Crawl a portal into the landing tables that the load jobs read."""

from __future__ import annotations

import logging
from datetime import date
from http import HTTPStatus
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.functions.conversions import iso_date
from larderwatch.functions.literals import collection_literal
from larderwatch.ingest import listing
from larderwatch.operators.groups import union_all
from larderwatch.operators.ids import with_sequential_ids
from larderwatch.plans.choosing import PageIndex, explode_references
from larderwatch.schemas import SCHEMAS
from larderwatch.sources import files
from larderwatch.sources.portal import PortalConfig
from larderwatch.sources.tables import read_table, get_table_path

log = logging.getLogger(__name__)

# Landing table that records the URL, timestamp and cause of every failed request.
FAILED_REQUESTS = "failed_requests"
INITIAL_BATCH_PAGES = 16
# After this many consecutive undated pages, assume the portal is down and fail the crawl.
MAX_UNUSABLE_PAGES = 256


class IncompleteCrawlError(RuntimeError):
    """Pagination reached neither the requested date nor the end of a list. No pages or documents were written."""


class ListingNotFoundError(IncompleteCrawlError):
    """The portal returned HTTP 404 for a listing page, so the list's URL is no longer valid."""


class CrawlResult(NamedTuple):
    """A crawl's requests and responses, and the ``index`` of its pages. Failed requests have a ``cause``."""

    pages: DataFrame
    documents: DataFrame
    index: PageIndex


def _next_id(spark: SparkSession, landing: str, table: str, id_col: str) -> int:
    if not files.exists(spark, get_table_path(landing, table)):
        return 1
    return (
        read_table(spark, landing, table).agg(F.zeroifnull(F.max(id_col))).first()[0]
        + 1
    )


def _record_failures(responses: DataFrame, landing: str, table: str) -> None:
    counts = dict(responses.groupBy("cause").count().collect())
    if failure_counts := {cause: count for cause, count in counts.items() if cause}:
        log.warning(
            "%d of %d requests for %s failed: %s",
            sum(failure_counts.values()),
            sum(counts.values()),
            table,
            failure_counts,
        )
        failures = responses.dropna(subset="cause").select(
            "url", "fetched_at", "http_status", "cause", "error"
        )
        failures.withColumn("table_name", F.lit(table)).write.mode("append").parquet(
            get_table_path(landing, FAILED_REQUESTS)
        )


def _append_to_landing(responses: DataFrame, landing: str, table: str) -> None:
    responses.to(SCHEMAS[table]).write.mode("append").parquet(
        get_table_path(landing, table)
    )


def _crawl_listing_pages(
    spark: SparkSession,
    portal: PortalConfig,
    landing: str,
    min_date: date,
    start_row: int,
) -> DataFrame:
    """Paginate each list until it ends or a page is dated on or before ``min_date``. ``place`` numbers pages from 0.

    The page count isn't known up front, so pages are fetched in parallel, in batches that double in size. A failed
    or undated page says nothing about later pages, so it is never treated as the end of a list.
    """
    page_no = F.col("place")
    seek_date = F.col("seek_date")
    is_past_end = seek_date.isNull() & F.col("html").rlike(portal.end_of_list)
    pagination_aggregates = [
        F.min(
            F.when(seek_date <= min_date.isoformat(), page_no).when(
                is_past_end, page_no - 1
            )
        ),
        F.min(F.when(F.col("http_status") == HTTPStatus.NOT_FOUND.value, page_no)),
        F.max(F.when(seek_date.isNotNull(), page_no)),
    ]
    batches = []
    batch_start = 0
    batch_end = INITIAL_BATCH_PAGES
    stop_pages = {}
    error = None
    undated_start = dict.fromkeys(portal.lists, 0)
    while not batches or not error and len(stop_pages) < len(undated_start):
        pending_lists = collection_literal(
            [name for name in undated_start if name not in stop_pages], "array<string>"
        )
        requests = (
            spark.range(batch_start, batch_end, numPartitions=1)
            .toDF("place")
            .withColumn("list", F.explode(pending_lists))
        )
        batches.append(
            portal.fetch_pages(
                requests.withColumn("start_row", start_row + page_no * portal.page_rows)
            )
        )
        dated_pages = batches[-1].withColumn(
            "seek_date", listing.seek_date(F.col("html"))
        )
        for name, stop_page, missing_page, last_dated_page in (
            dated_pages.groupBy("list").agg(*pagination_aggregates).collect()
        ):
            undated_start[name] = (
                undated_start[name] if last_dated_page is None else last_dated_page + 1
            )
            if missing_page is not None and (
                stop_page is None or missing_page <= stop_page
            ):
                error = ListingNotFoundError(
                    f"page {missing_page + 1} of the list '{name}' was not found"
                )
            elif stop_page is not None:
                stop_pages[name] = stop_page
            elif batch_end - undated_start[name] >= MAX_UNUSABLE_PAGES:
                error = IncompleteCrawlError(
                    f"the list '{name}' has no usable page from {undated_start[name] + 1} to {batch_end}"
                )
        batch_start, batch_end = batch_end, 2 * batch_end

    last_page_no = F.coalesce(
        F.try_element_at(collection_literal(stop_pages, "map<string, bigint>"), "list"),
        page_no,
    )
    pages = union_all(batches).filter(page_no <= last_page_no)
    _record_failures(pages, landing, "listing_pages")
    if error:
        raise error
    return pages


def download_documents(
    portal: PortalConfig, landing: str, references: DataFrame
) -> DataFrame:
    """Fetch each distinct ``reference``, e.g. from a download or retry queue, and append it to ``alert_documents``."""
    first_id = _next_id(references.sparkSession, landing, "alert_documents", "fetch_id")
    documents = with_sequential_ids(
        portal.fetch_documents(references.select("reference").distinct()),
        "fetch_id",
        first_id,
    )
    _record_failures(documents, landing, "alert_documents")
    _append_to_landing(documents, landing, "alert_documents")
    return documents


def download(
    spark: SparkSession,
    portal: PortalConfig,
    landing: str,
    min_date: str | date,
    max_date: str | date,
    start_row: int = 1,
) -> CrawlResult:
    """Crawl each list from ``start_row`` back to ``min_date``, and fetch the alerts needed to load the date range.

    Every request is appended to ``listing_pages`` or ``alert_documents`` under ``landing``, with one crawl ID per
    list. A request that exhausts its retries is written without a body and recorded with its cause in
    ``failed_requests``, and the crawl continues. Raises :class:`IncompleteCrawlError` if pagination can't complete.
    """
    window = listing.DateWindow(iso_date(min_date), iso_date(max_date))
    first_crawl_id, first_page_id = (
        _next_id(spark, landing, "listing_pages", name)
        for name in ("crawl_id", "page_id")
    )
    list_no = (
        F.array_position(
            collection_literal(list(portal.lists), "array<string>"), F.col("list")
        )
        - 1
    )
    id_columns = {
        "crawl_id": first_crawl_id + list_no,
        "page_id": first_page_id + F.col("place") * len(portal.lists) + list_no,
    }
    pages = (
        _crawl_listing_pages(spark, portal, landing, window.min_date, start_row)
        .withColumns(id_columns)
        .drop("place")
    )
    index = PageIndex.of(pages)
    # Write documents before pages so that a concurrent load never sees a page whose alerts haven't landed yet.
    documents = download_documents(
        portal, landing, explode_references(index.take([window]))
    )
    _append_to_landing(pages, landing, "listing_pages")
    return CrawlResult(pages, documents, index)
