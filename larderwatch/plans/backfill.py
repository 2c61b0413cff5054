"""Resumable backfill that stages historical data in monthly batches."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize, create_small_dataframe
from larderwatch.ingest.listing import DateWindow
from larderwatch.operators.groups import count_by
from larderwatch.plans import staging
from larderwatch.plans.choosing import LandingIndex, PageIndex, explode_references
from larderwatch.plans.lifecycle import BACKFILLED_WINDOWS, STORE_SCHEMAS
from larderwatch.schemas import BIGINT, DATE, STAGED_TABLES, schema
from larderwatch.sources.store import Append, Snapshot, Store

_BOUNDS = {"min_date": DATE, "max_date": DATE}
_COUNTS = (
    "pages_taken",
    "references_listed",
    "documents_used",
    "notification_rows",
    "hazard_rows",
    "country_rows",
)
_PROGRESS_SCHEMA = schema(batch_id=BIGINT, **_BOUNDS, **dict.fromkeys(_COUNTS, BIGINT))


def month_windows(
    newest_year: int, years: int, whole_calendar: bool = False
) -> list[DateWindow]:
    """Return one date window per month, newest first.

    By default, windows cover January to November, from day 1 to day 30 (28 in February). This misses pages dated
    between windows, and all but the first page dated on the first of a month, where a load stops. With
    ``whole_calendar``, each window starts on the previous month's end date, so no page is missed.
    """

    def build_window(year: int, month: int) -> DateWindow:
        month_start = date(year, month, 1)
        if whole_calendar:
            return DateWindow(
                month_start - timedelta(days=1),
                month_start.replace(day=calendar.monthrange(year, month)[1]),
            )
        return DateWindow(
            month_start, month_start.replace(day=28 if month == 2 else 30)
        )

    months = range(12 if whole_calendar else 11, 0, -1)
    return [
        build_window(year, month)
        for year in range(newest_year, newest_year - years, -1)
        for month in months
    ]


def _stage_windows(
    snapshot: Snapshot,
    landing_path: str,
    windows: Sequence[DateWindow],
    windows_per_commit: int,
) -> Snapshot:
    """Stage each window as a separate batch, selecting pages and documents once for all windows."""
    first_batch_id = staging.next_batch_id(snapshot)
    batch_rows = [
        {"batch_id": batch_id, **window._asdict()}
        for batch_id, window in enumerate(windows, first_batch_id)
    ]
    batches_df = create_small_dataframe(
        snapshot.spark, batch_rows, schema(batch_id=BIGINT, **_BOUNDS)
    )

    index = LandingIndex(snapshot, landing_path)
    pages_df = materialize(
        index.pages.take(windows).join(batches_df, list(_BOUNDS)), "taken"
    )
    references_df = materialize(
        explode_references(pages_df).select("batch_id", "reference").distinct(),
        "listed",
    )
    documents_df = materialize(
        references_df.join(
            index.newest_documents(references_df.select("reference")), "reference"
        ),
        "used",
    )

    for start_id in range(
        first_batch_id, first_batch_id + len(windows), windows_per_commit
    ):
        end_id = min(start_id + windows_per_commit, first_batch_id + len(windows)) - 1
        in_commit = F.col("batch_id").between(start_id, end_id)
        index_writes = index.writes(start_id) if start_id == first_batch_id else ()
        snapshot = staging.stage(
            snapshot, documents_df.filter(in_commit), end_id, index_writes
        )
        counts_df = count_by(
            ["batch_id"],
            dict(
                zip(
                    _COUNTS,
                    (
                        pages_df,
                        references_df,
                        documents_df,
                        *staging.read_newly_staged(snapshot),
                    ),
                )
            ),
        )
        progress_df = (
            batches_df.join(counts_df, "batch_id", "left").filter(in_commit).fillna(0)
        )
        snapshot = snapshot.write(Append(BACKFILLED_WINDOWS, progress_df))
        snapshot = snapshot.commit(
            f"backfill batches {start_id} to {end_id}", audit=STAGED_TABLES
        )
    return snapshot


def backfill(
    store: Store,
    landing_path: str,
    newest_year: int,
    years: int,
    whole_calendar: bool = False,
    windows_per_commit: int = 60,
) -> DataFrame:
    """Stage each month's listed alerts as a separate batch without publishing, and return per-window counts.

    Each commit writes up to ``windows_per_commit`` batches together with their progress rows in
    ``backfilled_windows``, so a restart skips exactly the completed windows.
    """
    snapshot = store.snapshot().create(
        {**STORE_SCHEMAS, BACKFILLED_WINDOWS: _PROGRESS_SCHEMA}
    )
    windows = month_windows(newest_year, years, whole_calendar)
    completed_windows = {
        DateWindow(*row)
        for row in snapshot.read(BACKFILLED_WINDOWS).select(*_BOUNDS).collect()
    }
    if pending_windows := [
        window for window in windows if window not in completed_windows
    ]:
        snapshot = _stage_windows(
            snapshot, landing_path, pending_windows, windows_per_commit
        )
    requested_windows_df = create_small_dataframe(
        store.spark, [window._asdict() for window in windows], schema(**_BOUNDS)
    )
    return (
        snapshot.read(BACKFILLED_WINDOWS)
        .join(requested_windows_df, list(_BOUNDS), "left_semi")
        .drop("batch_id")
    )


def find_missed_references(
    pages_df: DataFrame, newest_year: int, years: int
) -> DataFrame:
    """Return references that a backfill lists only with ``whole_calendar``, each with its latest ``seek_date``."""
    index = PageIndex.of(pages_df)

    def listed(whole_calendar: bool) -> DataFrame:
        references_df = explode_references(
            index.take(month_windows(newest_year, years, whole_calendar))
        )
        return references_df.groupBy("reference").agg(
            F.max("seek_date").alias("seek_date")
        )

    return listed(whole_calendar=True).join(
        listed(whole_calendar=False), "reference", "left_anti"
    )
