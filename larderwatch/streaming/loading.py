"""Streaming ingestion: queue alerts for download and load the downloaded documents into a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import run_concurrently, materialize, ensure_parallelism
from larderwatch.functions.text import is_valid_reference
from larderwatch.ingest.documents import (
    DOWNLOAD_ORDER,
    filter_accepted,
    latest_per_reference,
    rejected,
)
from larderwatch.ingest.listing import extract_page_links
from larderwatch.operators.joins import prefilter_by_keys
from larderwatch.plans import staging
from larderwatch.plans.lifecycle import CURRENT_DOCUMENTS, STORE_SCHEMAS
from larderwatch.plans.merge import MergeRules
from larderwatch.plans.publishing import publish
from larderwatch.schemas import ALERT_TABLES, BIGINT, TEXT, TIMESTAMP, Alerts, schema
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Append, Snapshot, Upsert
from larderwatch.streaming.runner import StreamJob

DOWNLOAD_QUEUE_TABLE = "download_queue"

_CURRENT_VERSION_SCHEMA = schema(reference=TEXT, fetched_at=TIMESTAMP, fetch_id=BIGINT)


def queue_downloads(pages: DataFrame, notifications: DataFrame) -> StreamJob:
    """Append each valid, unpublished reference from a stream of listing pages to ``download_queue`` exactly once.

    References are deduplicated against the queue itself. Spark's streaming deduplication would keep a second copy
    of the queue as state and cause skew by sending all links for a hot reference to a single task.
    """
    links = (
        extract_page_links(pages)
        .select("reference", "page_id")
        .filter(is_valid_reference(F.col("reference")))
    )

    def apply_batch(before: Snapshot, batch: DataFrame) -> Snapshot:
        listed_refs = materialize(
            batch.groupBy("reference").agg(F.min("page_id").alias("page_id")), "listed"
        )
        existing_refs = notifications.select("reference").union(
            before.read(DOWNLOAD_QUEUE_TABLE).select("reference")
        )
        new_refs = listed_refs.join(
            prefilter_by_keys(existing_refs, listed_refs, "reference"),
            "reference",
            "left_anti",
        )
        return before.write(Append(DOWNLOAD_QUEUE_TABLE, new_refs))

    return StreamJob(
        "queue downloads", links, apply_batch, {DOWNLOAD_QUEUE_TABLE: links.schema}
    )


def _get_latest_updates(before: Snapshot, documents: DataFrame) -> DataFrame:
    """Return the latest of the accepted ``documents`` per reference, unless the stored version is newer."""
    incoming = documents.select("reference", *DOWNLOAD_ORDER)
    stored = before.read(
        CURRENT_DOCUMENTS, collect_partition_names(incoming, REFERENCE_PARTITION_EXPR)
    )
    current_versions = prefilter_by_keys(stored, incoming, "reference").select(
        "reference", F.struct(*DOWNLOAD_ORDER).alias("rival")
    )
    joined = latest_per_reference(incoming).join(current_versions, "reference", "left")
    updates = joined.filter(
        F.isnull("rival") | (F.struct(*DOWNLOAD_ORDER) >= F.col("rival"))
    )
    return materialize(updates.drop("rival"), "in-force")


def _load_batch(before: Snapshot, downloads: DataFrame) -> Snapshot:
    batch_id = staging.next_batch_id(before)
    parsed = staging.parse_publishable(ensure_parallelism(downloads))
    documents = staging.with_batch_id(materialize(parsed, "documents"), batch_id)

    quarantine_append = Append(staging.QUARANTINED_DOCUMENTS, rejected(documents))
    stage_batch = partial(
        staging.stage,
        before,
        filter_accepted(documents),
        batch_id,
        [quarantine_append],
        repeats=True,
    )
    staged, updates = run_concurrently(
        before.spark,
        [stage_batch, partial(_get_latest_updates, before, filter_accepted(documents))],
    )

    latest_alerts = Alerts(
        *(
            df.join(updates, "fetch_id", "left_semi")
            for df in staging.read_newly_staged(staged)
        )
    )
    version_upsert = Upsert(
        CURRENT_DOCUMENTS,
        updates,
        ["reference"],
        updates,
        partition_by=REFERENCE_PARTITION_EXPR,
    )
    return publish(
        staged,
        latest_alerts,
        [batch_id],
        MergeRules(whole_alerts=True),
        also=[version_upsert],
    )


def load_documents(downloads: DataFrame) -> StreamJob:
    """Stage each micro-batch of downloads and publish each alert from its latest valid document.

    ``documents_in_force`` tracks that document per reference, so a late-arriving older one is staged but not published.
    """
    schemas = {**STORE_SCHEMAS, CURRENT_DOCUMENTS: _CURRENT_VERSION_SCHEMA}
    return StreamJob(
        "load documents", downloads, _load_batch, schemas, audit=ALERT_TABLES
    )
