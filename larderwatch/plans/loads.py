"""Jobs that load listing pages and documents from the landing zone, through staging, into the published tables.

Each job stages and publishes in a single atomic commit. An interrupted job therefore leaves the store
unchanged, and recovery only requires rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import (
    materialize,
    materialize_with_count,
    ensure_parallelism,
)
from larderwatch.functions.conversions import iso_date
from larderwatch.ingest.documents import (
    DOWNLOAD_ORDER,
    filter_accepted,
    latest_and_rejected,
    rejected,
)
from larderwatch.ingest.listing import DateWindow
from larderwatch.operators.joins import prefilter_by_keys
from larderwatch.plans import lifecycle, staging
from larderwatch.plans.choosing import LandingIndex, explode_references
from larderwatch.plans.lifecycle import BACKFILLED_WINDOWS, CURRENT_DOCUMENTS
from larderwatch.plans.merge import DEFAULT_RULES, MergeRules
from larderwatch.plans.publishing import Publication, publish, with_child_counts
from larderwatch.schemas import ALERT_TABLES, BIGINT, TEXT, Alerts, schema
from larderwatch.sources.landing import read_json_lines
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Append, Overwrite, Snapshot, Store, Write

LISTED_REFERENCES = "listed_references"
LAST_LOAD = "last_load"

LOAD_SCHEMAS = {
    **lifecycle.STORE_SCHEMAS,
    LISTED_REFERENCES: schema(batch_id=BIGINT, reference=TEXT, fetch_id=BIGINT),
}


@dataclass(frozen=True)
class LoadResult(Publication):
    """The result of a load. ``batch_id`` identifies the staged batch, or is None if nothing was listed."""

    batch_id: int | None = None

    def fates(self) -> DataFrame:
        """Return each listed reference with the ``fetch_id`` used, its ``outcome`` and its published state."""
        listed = (
            self.after.last_written(LISTED_REFERENCES)
            .filter(F.col("batch_id") == self.batch_id)
            .drop("batch_id")
        )
        fallback_outcome = F.when(F.col("fetch_id").isNull(), "no_document").otherwise(
            "refused"
        )
        pruned_tables = lifecycle.published(
            self.after, collect_partition_names(listed, REFERENCE_PARTITION_EXPR)
        )
        stored = Alerts(
            *(prefilter_by_keys(df, listed, "reference") for df in pruned_tables)
        )
        outcomes_df = (
            listed.join(self.outcomes(), "reference", "left")
            .join(
                stored.notifications.select("reference", "last_update"),
                "reference",
                "left",
            )
            .withColumn("outcome", F.coalesce("outcome", fallback_outcome))
        )
        return with_child_counts(outcomes_df, stored)


@dataclass(frozen=True)
class _LoadRequest:
    """Parameters of a load. Without a ``min_date``, the load starts at the store's high-water mark."""

    landing: str
    min_date: date | None
    max_date: date
    rules: MergeRules
    new_only: bool


def high_water_mark(snapshot: Snapshot) -> date | None:
    """Return the latest published ``notification_date``, or None if there is none."""
    return snapshot.read("notifications").agg(F.max("notification_date")).first()[0]


def stage_and_publish(
    before: Snapshot,
    batch_id: int,
    listed: DataFrame,
    documents: DataFrame,
    also: Sequence[Write],
    rules: MergeRules,
) -> Snapshot:
    """Stage and publish accepted documents as one batch and record each ``listed`` reference, without committing."""
    fetch_ids = listed.select("reference").join(
        documents.select("reference", "fetch_id"), "reference", "left"
    )
    listed_write = Append(LISTED_REFERENCES, staging.with_batch_id(fetch_ids, batch_id))
    staged = staging.stage(
        before,
        staging.with_batch_id(documents, batch_id),
        batch_id,
        [listed_write, *also],
    )
    return publish(staged, staging.read_newly_staged(staged), [batch_id], rules)


def _run_load(store: Store, request: _LoadRequest) -> LoadResult:
    before = store.snapshot().create(LOAD_SCHEMAS)
    index = LandingIndex(before, request.landing)
    batch_id = staging.next_batch_id(before)
    if (
        before.marks.get(LAST_LOAD)
        == {"request": str(request), "version": before.version}
        and not index.has_arrivals
    ):
        # Idempotent retry: a previous attempt at this load made the latest commit, so return its result.
        return LoadResult(
            store.snapshot(before.version - 1).create(LOAD_SCHEMAS),
            before,
            batch_id - 1,
        )

    min_date = request.min_date or high_water_mark(before)
    if min_date is None or min_date >= request.max_date:
        return LoadResult(before, before)
    references = (
        explode_references(index.pages.take([DateWindow(min_date, request.max_date)]))
        .select("reference")
        .distinct()
    )
    if request.new_only:
        stored = before.read(
            "notifications",
            collect_partition_names(references, REFERENCE_PARTITION_EXPR),
        )
        references = references.join(stored, "reference", "left_anti")
    listed, listed_count = materialize_with_count(references, "listed")
    if not listed_count:
        return LoadResult(before, before)

    documents = materialize(index.newest_documents(listed), "used")
    after = (
        stage_and_publish(
            before, batch_id, listed, documents, index.writes(batch_id), request.rules
        )
        .mark(LAST_LOAD, {"request": str(request), "version": before.version + 1})
        .commit(f"load {min_date} to {request.max_date}", audit=ALERT_TABLES)
    )
    return LoadResult(before, after, batch_id)


def load_latest(
    store: Store,
    landing: str,
    today: str | date,
    rules: MergeRules = DEFAULT_RULES,
    new_only: bool = False,
) -> LoadResult:
    """Incrementally load the alerts listed since the latest published ``notification_date``; a no-op without one.

    ``landing`` is a data folder with ``listing_pages`` and ``alert_documents``. Each listed reference is
    loaded from its latest valid download. With ``new_only``, already published references are skipped.
    """
    return _run_load(
        store, _LoadRequest(landing, None, iso_date(today), rules, new_only)
    )


def load_between(
    store: Store,
    landing: str,
    min_date: str | date,
    max_date: str | date,
    rules: MergeRules = DEFAULT_RULES,
    new_only: bool = False,
) -> LoadResult:
    """Load or reload the alerts on the listing pages between two ``YYYY-MM-DD`` bounds, as :func:`load_latest` does.

    The bounds select whole pages; individual alerts are never filtered by date.
    """
    return _run_load(
        store,
        _LoadRequest(landing, iso_date(min_date), iso_date(max_date), rules, new_only),
    )


def rebuild(store: Store, landing_folder: str) -> Snapshot:
    """Rebuild the six alert tables from the latest valid download of each alert in a JSON Lines folder.

    The old tables stay readable until the new ones pass validation. Everything else in the store, such as
    indicators, models and streaming progress, is preserved.
    """
    before = store.snapshot()
    empty = lifecycle.reset(
        before.drop(ALERT_TABLES).truncate([BACKFILLED_WINDOWS])
    ).create(lifecycle.STORE_SCHEMAS)
    batch_id = staging.next_batch_id(empty)
    parsed = staging.parse_publishable(
        ensure_parallelism(
            read_json_lines(store.spark, landing_folder, "alert_documents")
        )
    )
    documents = staging.with_batch_id(
        materialize(latest_and_rejected(parsed), "documents"), batch_id
    )
    extra_writes = [Append(staging.QUARANTINED_DOCUMENTS, rejected(documents))]
    if CURRENT_DOCUMENTS in before:
        extra_writes.append(
            Overwrite(
                CURRENT_DOCUMENTS,
                filter_accepted(documents).select("reference", *DOWNLOAD_ORDER),
            )
        )
    staged = staging.stage(empty, filter_accepted(documents), batch_id, extra_writes)
    rebuilt = publish(staged, staging.read_newly_staged(staged), [batch_id]).commit(
        "rebuild", audit=ALERT_TABLES
    )
    lifecycle.remove_unreferenced_folders(before, rebuilt)
    return rebuilt
