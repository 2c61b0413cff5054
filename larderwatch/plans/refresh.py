"""End-to-end incremental refresh from the portal: crawl from the high-water mark, download, stage and publish."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize_with_count, create_small_dataframe
from larderwatch.functions.conversions import iso_date
from larderwatch.ingest.documents import filter_accepted, parse_documents, rejected
from larderwatch.plans import loads, staging
from larderwatch.plans.download import ListingNotFoundError, download
from larderwatch.plans.merge import DEFAULT_RULES, MergeRules
from larderwatch.schemas import ALERT_TABLES, INT, TEXT, schema
from larderwatch.sources.portal import PortalConfig
from larderwatch.sources.store import Store

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = schema(reference=TEXT, http_status=INT, cause=TEXT)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: its ``load``, plus the HTTP status and any failure ``cause`` per listed reference."""

    load: loads.LoadResult
    answers: DataFrame

    def fates(self) -> DataFrame:
        """Return each listed reference with its response status, its ``outcome`` and its published state."""
        outcome = F.when(F.col("cause").isNotNull(), "failed").otherwise(
            F.col("outcome")
        )
        return (
            self.answers.join(self.load.fates(), "reference")
            .drop("fetch_id")
            .withColumn("outcome", outcome)
        )


def refresh(
    store: Store,
    portal: PortalConfig,
    landing: str,
    today: str | date,
    rules: MergeRules = DEFAULT_RULES,
) -> RefreshResult:
    """Download the alerts listed since the high-water mark and publish them in one commit.

    Only this run's responses are used, so an alert whose download fails or is invalid stays unchanged. The responses
    are saved to the ``landing`` data folder regardless. Nothing is loaded if the store has no dated alert or a listing
    page is not found. The job fails if pagination reaches neither the high-water mark nor the end of a listing.
    """
    before = store.snapshot().create(loads.LOAD_SCHEMAS)
    today = iso_date(today)
    noop_result = RefreshResult(
        loads.LoadResult(before, before),
        create_small_dataframe(store.spark, [], _RESPONSE_SCHEMA),
    )
    min_date = loads.high_water_mark(before)
    if min_date is None or min_date >= today:
        return noop_result
    try:
        crawl = download(store.spark, portal, landing, min_date, today)
    except ListingNotFoundError as exc:
        log.error("nothing is listed: %s", exc)
        return noop_result
    documents, listed_count = materialize_with_count(
        parse_documents(crawl.documents), "documents"
    )
    if not listed_count:
        return noop_result

    batch_id = staging.next_batch_id(before)
    quarantine_writes = staging.build_quarantine_writes(
        before, batch_id, crawl.index.unusable(), rejected(documents)
    )
    after = loads.stage_and_publish(
        before,
        batch_id,
        documents,
        filter_accepted(documents),
        quarantine_writes,
        rules,
    )
    after = after.commit(f"refresh {min_date} to {today}", audit=ALERT_TABLES)
    responses = crawl.documents.join(documents.select("fetch_id", "reason"), "fetch_id")
    responses = responses.withColumn("cause", F.coalesce("cause", "reason")).select(
        *_RESPONSE_SCHEMA.names
    )
    return RefreshResult(loads.LoadResult(before, after, batch_id), responses)
