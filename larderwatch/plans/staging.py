"""Append parsed documents to the staging tables and quarantine records that fail validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize, ensure_parallelism
from larderwatch.functions.text import KeepSide, is_valid_reference
from larderwatch.ingest.documents import (
    CHILD_FIELDS,
    DOWNLOAD_ORDER,
    filter_accepted,
    explode_child_rows,
    parse_documents,
    rejected,
)
from larderwatch.operators.groups import count_by, union_all
from larderwatch.operators.ids import with_sequential_ids
from larderwatch.plans.lifecycle import (
    STAGING_IDS,
    STORE_SCHEMAS,
    read_staged,
    get_max_staging_ids,
)
from larderwatch.plans.quality import is_too_long, quarantine_rows
from larderwatch.schemas import (
    NOTIFICATION_FIELDS,
    STAGED_TABLES,
    Alerts,
    get_length_limits,
)
from larderwatch.sources.store import Append, Snapshot, Store, Write

QUARANTINED_PAGES = "quarantined_pages"
QUARANTINED_DOCUMENTS = "quarantined_documents"
QUARANTINED_ROWS = "quarantined_rows"


def next_batch_id(snapshot: Snapshot) -> int:
    """Return a batch id higher than any the store has used, including imported, pruned and cleared batches."""
    return get_max_staging_ids(snapshot)["batch_id"] + 1


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Prepend a ``batch_id`` column."""
    return df.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")


def build_quarantine_writes(
    snapshot: Snapshot, batch_id: int, pages: DataFrame, documents: DataFrame
) -> list[Append]:
    """Build appends for rejected pages and documents, skipping those already quarantined for the same reason."""

    def build_append(table: str, df: DataFrame, key: str) -> Append:
        new_df = (
            df.join(snapshot.read(table), [key, "reason"], "left_anti")
            if table in snapshot
            else df
        )
        return Append(table, with_batch_id(new_df, batch_id))

    return [
        build_append(QUARANTINED_PAGES, pages, "page_id"),
        build_append(QUARANTINED_DOCUMENTS, documents, "fetch_id"),
    ]


def parse_publishable(downloads: DataFrame) -> DataFrame:
    """Parse downloads, also rejecting those whose notification would fail staging or be skipped when publishing."""
    reason = F.when(is_too_long("staged_notifications"), "too_long").when(
        ~is_valid_reference(F.col("reference")), "short_reference"
    )
    return parse_documents(downloads, further_reason=reason)


def validate_rows(documents: DataFrame) -> Alerts:
    """Split accepted documents into notification, hazard and country rows, setting ``reason`` on invalid rows."""
    lineage_cols = [
        name
        for name in ("batch_id", "fetch_id", "reference")
        if name in documents.columns
    ]
    notifications = documents.select(
        *lineage_cols, "fetched_at", *NOTIFICATION_FIELDS
    ).withColumn("reason", F.when(is_too_long("staged_notifications"), "too_long"))

    def validate_children(kind: str, table: str) -> DataFrame:
        reason = F.when(~F.col("complete"), "missing_child").when(
            is_too_long(table), "too_long"
        )
        return (
            explode_child_rows(documents, kind, lineage_cols)
            .withColumn("reason", reason)
            .drop("complete")
        )

    return Alerts(
        notifications,
        validate_children("hazards", "staged_hazards"),
        validate_children("countries", "staged_countries"),
    )


def filter_valid_rows(validated: Alerts) -> Alerts:
    """Return the rows that passed validation, without the ``reason`` column."""
    return Alerts(
        *(df.filter(F.col("reason").isNull()).drop("reason") for df in validated)
    )


def filter_valid_children(kind: str) -> Column:
    """Filter a parsed document's "hazards" or "countries" array to the elements that pass staging validation."""
    length_limits = get_length_limits(f"staged_{kind}")

    def is_valid_field(child: Column, name: str) -> Column:
        return (
            F.length(child[name]) <= length_limits[name]
            if name in length_limits
            else child[name].isNotNull()
        )

    return F.filter(
        kind,
        lambda child: reduce(
            and_, [is_valid_field(child, name) for name in CHILD_FIELDS[kind]]
        ),
    )


def stage(
    snapshot: Snapshot,
    documents: DataFrame,
    last_batch_id: int,
    also: Sequence[Write] = (),
    repeats: bool = False,
) -> Snapshot:
    """Append accepted documents to the staging tables, without committing.

    Args:
        snapshot: the snapshot to append to.
        documents: parsed documents with their ``batch_id``. They are read several times, so materialize them first.
        last_batch_id: the highest ``batch_id`` in ``documents``.
        also: additional writes to run alongside the staging writes.
        repeats: whether a reference can appear in multiple downloads. If so, stage ids are assigned in download
            order, so that the newer version wins a tie during the merge.
    """
    validated = validate_rows(documents)
    last_stage_id = get_max_staging_ids(snapshot)["stage_id"]
    notifications, *child_dfs = filter_valid_rows(validated)

    def build_notifications_write() -> Append:
        ordered_df = (
            notifications.orderBy("batch_id", *DOWNLOAD_ORDER)
            if repeats
            else notifications
        )
        return Append(
            "staged_notifications",
            with_sequential_ids(ordered_df, "stage_id", last_stage_id + 1),
        )

    quarantine_write = Append(
        QUARANTINED_ROWS, union_all(map(quarantine_rows, validated, STAGED_TABLES))
    )
    after = snapshot.write(
        build_notifications_write,
        *map(Append, STAGED_TABLES[1:], child_dfs),
        quarantine_write,
        *also,
    )
    added_count = after.count("staged_notifications") - snapshot.count(
        "staged_notifications"
    )
    return after.mark(
        STAGING_IDS,
        {
            "batch_id": last_batch_id,
            "stage_id": last_stage_id + added_count,
            "known": True,
        },
    )


def read_newly_staged(snapshot: Snapshot) -> Alerts:
    """Read the rows appended by the :func:`stage` call that produced this snapshot."""
    return Alerts(*map(snapshot.last_written, STAGED_TABLES))


def stage_documents(
    store: Store, downloads: DataFrame, keep: KeepSide = "tail"
) -> Snapshot:
    """Parse all downloads, including duplicates, and commit them to staging as one batch."""
    before = store.snapshot().create(STORE_SCHEMAS)
    batch_id = next_batch_id(before)
    parsed_df = with_batch_id(
        materialize(
            parse_documents(ensure_parallelism(downloads), keep=keep), "documents"
        ),
        batch_id,
    )
    after = stage(
        before,
        filter_accepted(parsed_df),
        batch_id,
        [Append(QUARANTINED_DOCUMENTS, rejected(parsed_df))],
        repeats=True,
    )
    return after.commit(f"stage batch {batch_id}", audit=STAGED_TABLES)


def count_rows_per_document(snapshot: Snapshot, batch_id: int) -> DataFrame:
    """Count the staged rows and the rows rejected as too long for each accepted document in a batch."""
    dfs_to_count = dict(
        zip(("notification_rows", "hazard_rows", "country_rows"), read_staged(snapshot))
    )
    dfs_to_count["refused_rows"] = snapshot.read(QUARANTINED_ROWS).filter(
        F.col("reason") == "too_long"
    )
    batch_dfs = {
        name: df.filter(F.col("batch_id") == batch_id)
        for name, df in dfs_to_count.items()
    }
    return count_by(["fetch_id", "reference"], batch_dfs)
