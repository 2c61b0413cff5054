"""Extract alert references and dates from listing pages, and select the pages for each load window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.conversions import day_month_year
from larderwatch.functions.literals import collection_literal
from larderwatch.functions.markup import link_targets, extract_text_runs
from larderwatch.functions.text import strip_white_space
from larderwatch.operators.joins import skew_safe_join

# Prefix of the alert reference in a link URL.
REFERENCE_MARKER = "REFERENCE="
# Number of newest dates to skip when computing a page's seek date, as they may be outliers such as the crawl date.
MAX_OUTLIER_DATES = 2


class DateWindow(NamedTuple):
    """The date range of a single load."""

    min_date: date
    max_date: date


def linked_references(html: Column) -> Column:
    """Extract the uppercased references a page links to, in document order, including duplicates."""
    links = F.filter(link_targets(html), lambda link: link.contains(REFERENCE_MARKER))
    return F.transform(
        links,
        lambda link: F.upper(
            F.substr(link, F.instr(link, REFERENCE_MARKER) + len(REFERENCE_MARKER))
        ),
    )


def page_dates(html: Column) -> Column:
    """Extract dates from text nodes that contain only a date, newest first, including duplicates."""
    texts = extract_text_runs(
        F.coalesce(html, F.lit("")),
        alphabet=r"0-9/\p{IsWhite_Space}",
        min_length=len("d/m/yyyy"),
    )
    dates = F.transform(
        F.transform(texts, strip_white_space), lambda text: day_month_year(text)
    )
    return F.sort_array(F.array_compact(dates), asc=False)


def seek_date(html: Column) -> Column:
    """Return a page's seek date: its third-newest date, or null if it has fewer than three."""
    return F.get(page_dates(html), MAX_OUTLIER_DATES)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per alert link, with all page columns except ``html``, a 1-based ``link_no`` and ``reference``."""
    links = pages.select(
        "*",
        F.posexplode(linked_references(F.col("html"))).alias("link_no", "reference"),
    )
    return links.drop("html").withColumn("link_no", F.col("link_no") + 1)


def seek_dates(pages: DataFrame) -> DataFrame:
    """Return each page's date count, date range and ``seek_date`` (its third-newest date)."""
    pages_with_dates = pages.select("page_id", page_dates(F.col("html")).alias("dates"))
    return pages_with_dates.select(
        "page_id",
        F.size("dates").alias("date_count"),
        F.array_min("dates").alias("oldest_date"),
        F.array_max("dates").alias("newest_date"),
        F.get("dates", MAX_OUTLIER_DATES).alias("seek_date"),
    )


def build_page_index(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build an index of each page's crawl offset and seek date, which is much smaller than the raw HTML."""
    is_fetched = F.isnotnull("html").alias("fetched")
    seek_date_col = seek_date(F.col("html")).alias("seek_date")
    return pages.select(
        "page_id", "crawl_id", "start_row", is_fetched, seek_date_col, *extra_cols
    )


def unusable_pages(page_index: DataFrame) -> DataFrame:
    """Return the pages that have no seek date, with the reason for each."""
    reason = F.when(F.col("fetched"), "too_few_dates").otherwise("not_fetched")
    return page_index.filter(F.col("seek_date").isNull()).select(
        "page_id", "crawl_id", "start_row", reason.alias("reason")
    )


def pages_in_windows(page_index: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Select the pages to load for each window, adding the window's ``min_date`` and ``max_date``.

    Crawls list alerts from newest to oldest. A load skips pages with a seek date after ``max_date`` and reads up to
    and including the first ``start_row`` dated on or before ``min_date``. This cutoff is a min aggregate per crawl
    and window, so no task has to scan a crawl sequentially. ``page_index`` is read twice, so materialize it first.
    """
    windows = [window for window in windows if window.max_date > window.min_date]
    bounds = collection_literal(
        [window._asdict() for window in windows],
        "array<struct<min_date: date, max_date: date>>",
    )
    if not windows:
        return page_index.select("*", F.inline(bounds))
    cutoff_sql = ", ".join(
        f"min(start_row) FILTER (WHERE seek_date <= DATE '{window.min_date}')"
        for window in windows
    )
    crawl_cutoffs = page_index.groupBy("crawl_id").agg(
        F.expr(f"array({cutoff_sql})").alias("stops")
    )

    def is_page_in_window(window: Column, index: Column) -> Column:
        cutoff = F.coalesce(F.get("stops", index), "start_row")
        return (F.col("seek_date") <= window["max_date"]) & (
            F.col("start_row") <= cutoff
        )

    candidates = page_index.filter(
        F.col("seek_date") <= max(window.max_date for window in windows).isoformat()
    )
    pages_with_cutoffs = skew_safe_join(candidates, crawl_cutoffs, on=["crawl_id"])
    return pages_with_cutoffs.select(
        *page_index.columns, F.inline(F.filter(bounds, is_page_in_window))
    )


def unpublished_references(
    pages: DataFrame, parsed: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return listed but unpublished references, and whether each has a valid download.

    ``parsed`` has one row per download, with its ``reference`` and its rejection ``reason``, if any.
    """
    listed_references = (
        extract_page_links(pages)
        .groupBy("reference")
        .agg(F.count("*").alias("links"), F.min("fetched_at").alias("first_listed_at"))
    )
    download_counts = parsed.groupBy("reference").agg(
        F.count("*").alias("downloads"), F.count("reason").alias("rejected")
    )
    readiness = (
        F.when(F.col("downloads").isNull(), "unfetched")
        .when(F.col("rejected") == F.col("downloads"), "failed")
        .otherwise("ready")
    )
    return (
        listed_references.join(notifications, "reference", "left_anti")
        .join(download_counts, "reference", "left")
        .select(
            *listed_references.columns,
            F.coalesce("downloads", F.lit(0)).alias("downloads"),
            readiness.alias("readiness"),
        )
    )
