"""Monitor downloads for outages, risk escalations, and listed alerts that were not fetched."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.ingest.documents import (
    DOWNLOAD_ORDER,
    filter_accepted,
    parse_documents,
)
from larderwatch.ingest.listing import extract_page_links
from larderwatch.operators.as_of import with_next_event
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join
from larderwatch.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, schema
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Append, Snapshot, Upsert
from larderwatch.streaming.runner import StreamJob

FETCH_HEALTH_TABLE = "fetch_health"
RISK_ESCALATIONS_TABLE = "risk_escalations"
FETCH_DELAYS_TABLE = "fetch_delays"
DOWNLOAD_TIMES_TABLE = "download_times"

_LISTING_COLUMN_TYPES = {"crawl_id": BIGINT, "reference": TEXT, "listed_at": TIMESTAMP}
_DOWNLOAD_COLUMN_TYPES = {"reference": TEXT, "downloaded_at": TIMESTAMP}


def fetch_health(downloads: DataFrame) -> StreamJob:
    """Maintain ``fetch_health``: total, failed and unusable download counts and the failure rate per UTC hour."""
    not_fetched_count = F.count_if(F.col("reason") == "not_fetched")
    metrics = {
        "downloads": F.count("*"),
        "not_fetched": not_fetched_count,
        "unusable": F.count("reason") - not_fetched_count,
        "failure_rate": F.count("reason") / F.count("*"),
    }
    hourly_metrics = (
        parse_documents(downloads, children=())
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(F.col("window.start").alias("hour_start"), *metrics)
    )

    def apply_batch(before: Snapshot, batch: DataFrame) -> Snapshot:
        return before.write(Upsert(FETCH_HEALTH_TABLE, batch, ["hour_start"]))

    return StreamJob(
        "fetch health",
        hourly_metrics,
        apply_batch,
        {FETCH_HEALTH_TABLE: hourly_metrics.schema},
    )


def risk_escalations(downloads: DataFrame) -> StreamJob:
    """Maintain ``risk_escalations``: alerts rated 'serious' in a later document but not in their first.

    The state per alert is two minimums: its earliest document and its earliest serious one. Both are independent
    of arrival order, so a late document updates or deletes a row without special handling.
    """
    document = F.struct(*DOWNLOAD_ORDER, "risk_decision")
    serious_document = F.when(F.col("risk_decision") == "serious", document)
    serious_alerts = (
        filter_accepted(parse_documents(downloads, children=()))
        .groupBy("reference")
        .agg(F.min(document).alias("first"), F.min(serious_document).alias("serious"))
        .filter(F.col("serious").isNotNull())
        .select(
            "reference",
            F.col("first.risk_decision").alias("first_risk"),
            F.col("first.fetched_at").alias("first_seen_at"),
            F.col("serious.fetched_at").alias("escalated_at"),
            "serious.fetch_id",
        )
    )

    def apply_batch(before: Snapshot, batch: DataFrame) -> Snapshot:
        updates = materialize(batch, "serious")
        escalated = updates.filter(F.col("first_risk") != "serious")
        return before.write(
            Upsert(
                RISK_ESCALATIONS_TABLE,
                escalated,
                ["reference"],
                updates,
                partition_by=REFERENCE_PARTITION_EXPR,
            )
        )

    return StreamJob(
        "risk escalations",
        serious_alerts,
        apply_batch,
        {RISK_ESCALATIONS_TABLE: serious_alerts.schema},
    )


def _get_candidate_downloads(
    history: DataFrame, listings: DataFrame, allowed_seconds: int
) -> DataFrame:
    """Return stored downloads that could match a listing: those in the same time bucket or the next one."""

    def get_time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / allowed_seconds)

    time_buckets = F.explode(
        F.array(get_time_bucket("listed_at"), get_time_bucket("listed_at") + 1)
    )
    join_keys = listings.select("reference", time_buckets.alias("period"))
    # The history is appended roughly in time order, so this filter lets the scan skip older files.
    recent = history.filter(
        F.col("downloaded_at") >= listings.agg(F.min("listed_at")).scalar()
    )
    recent = recent.withColumn("period", get_time_bucket("downloaded_at"))
    return skew_safe_join(
        recent, join_keys, on=["reference", "period"], how="left_semi"
    ).select(*_DOWNLOAD_COLUMN_TYPES)


def _get_affected_listings(
    stored_delays: DataFrame, events: DataFrame, allowed_seconds: int
) -> DataFrame:
    """Return stored rows that a batch may update: those within its crawl ID range or download time window."""
    crawl_id = F.col("crawl_id")
    listed_at = F.unix_seconds("listed_at")
    downloaded_at = F.unix_seconds("downloaded_at")
    bounds = events.groupBy("reference").agg(
        F.min(crawl_id).alias("first_crawl"),
        F.max(crawl_id).alias("last_crawl"),
        (F.min(downloaded_at) - allowed_seconds).alias("earliest"),
        F.max(downloaded_at).alias("latest"),
    )
    in_range = crawl_id.between(
        bounds.first_crawl, bounds.last_crawl
    ) | listed_at.between(bounds.earliest, bounds.latest)
    return materialize(
        skew_safe_join(stored_delays, bounds, on=["reference"]).filter(in_range),
        "revisable",
    )


def _update_fetch_delays(
    allowed_seconds: int, before: Snapshot, batch: DataFrame
) -> Snapshot:
    first_listed_at = F.min("listed_at").alias("listed_at")
    events = materialize(
        batch.groupBy("crawl_id", *_DOWNLOAD_COLUMN_TYPES).agg(first_listed_at),
        "events",
    )
    new_listings = events.select(*_LISTING_COLUMN_TYPES).dropna()
    new_downloads = events.select(*_DOWNLOAD_COLUMN_TYPES).dropna()
    stored_delays = before.read(
        FETCH_DELAYS_TABLE, collect_partition_names(events, REFERENCE_PARTITION_EXPR)
    )
    affected = _get_affected_listings(stored_delays, events, allowed_seconds)
    listings = (
        new_listings.union(affected.select(*_LISTING_COLUMN_TYPES))
        .groupBy("crawl_id", "reference")
        .agg(first_listed_at)
    )

    # Stored rows already hold their earliest matching download so far, so only new listings need a history lookup.
    candidate_downloads = _get_candidate_downloads(
        before.read(DOWNLOAD_TIMES_TABLE), new_listings, allowed_seconds
    )
    downloads = union_all(
        [
            new_downloads,
            candidate_downloads,
            affected.select(*_DOWNLOAD_COLUMN_TYPES).dropna(),
        ]
    )

    is_on_time = (
        F.unix_micros("downloaded_at") - F.unix_micros("listed_at")
        <= allowed_seconds * 1_000_000
    )
    delays = (
        with_next_event(listings, downloads, "reference", "listed_at", "downloaded_at")
        .withColumn("downloaded_at", F.when(is_on_time, F.col("downloaded_at")))
        .withColumn("overdue", F.isnull("downloaded_at"))
    )
    delays_upsert = Upsert(
        FETCH_DELAYS_TABLE,
        delays,
        ["crawl_id", "reference"],
        partition_by=REFERENCE_PARTITION_EXPR,
    )
    return before.write(delays_upsert, Append(DOWNLOAD_TIMES_TABLE, new_downloads))


def fetch_delays(
    pages: DataFrame, downloads: DataFrame, allowed_hours: int = 168
) -> StreamJob:
    """Maintain ``fetch_delays``: when each crawl first listed an alert, and its first download within ``allowed_hours``.

    A stream-stream join would need a watermark, drop late rows, and pair each listing of a hot alert with all of its
    downloads. Instead, the streams are unioned and each micro-batch updates the stored rows for its references.
    """
    listings = extract_page_links(pages).select(
        "crawl_id", "reference", F.col("fetched_at").alias("listed_at")
    )
    successful_downloads = downloads.filter(F.col("xml_text").isNotNull()).select(
        F.upper("reference").alias("reference"),
        F.col("fetched_at").alias("downloaded_at"),
    )
    events = listings.unionByName(successful_downloads, allowMissingColumns=True)
    schemas = {
        DOWNLOAD_TIMES_TABLE: schema(**_DOWNLOAD_COLUMN_TYPES),
        FETCH_DELAYS_TABLE: schema(
            **_LISTING_COLUMN_TYPES | _DOWNLOAD_COLUMN_TYPES, overdue=BOOLEAN
        ),
    }
    return StreamJob(
        "fetch delays",
        events,
        partial(_update_fetch_delays, allowed_hours * 3600),
        schemas,
    )
