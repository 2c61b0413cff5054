"""Reconcile two stores alert by alert, before a copy or a rebuilt store replaces the live one.

Ids, row order and duplicate child rows are ignored. Values are compared with null-safe equality.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import run_concurrently, materialize
from larderwatch.ingest.documents import CHILD_FIELDS
from larderwatch.operators.groups import count_by
from larderwatch.operators.joins import skew_safe_join
from larderwatch.schemas import NOTIFICATION_FIELDS, Alerts
from larderwatch.sources.store import Overwrite, Snapshot, Store
from larderwatch.sources.tables import read_published_tables

RECONCILIATION_TABLE = "reconciliation"
# Tables of rows present on only one side; the ``store`` column identifies which.
DIFF_TABLES = {kind: f"differing_{kind}" for kind in Alerts._fields}
SIDES = ("old", "new")


def _find_orphan_references(alerts: Alerts) -> DataFrame:
    """Find references that have child rows but no notification. Only the reference column is shuffled."""
    child_references = alerts.hazards.select("reference").union(
        alerts.countries.select("reference")
    )
    counts = count_by(
        ["reference"], {"parents": alerts.notifications, "children": child_references}
    )
    return materialize(
        counts.filter(F.col("parents") == 0).select("reference"), "orphans"
    )


def _select_comparable_rows(alerts: Alerts, orphans: DataFrame, kind: str) -> DataFrame:
    """Select a table's rows without their ids. Orphans are filtered out, during the scan if there are few."""
    df = getattr(alerts, kind)
    if kind == "notifications":
        return df
    child_df = df.select("reference", *CHILD_FIELDS[kind]).dropna(subset="reference")
    return skew_safe_join(child_df, orphans, on=["reference"], how="left_anti")


def _build_diff_write(
    sides: dict[str, Alerts], orphans: dict[str, DataFrame], kind: str
) -> Overwrite:
    old_df, new_df = (
        _select_comparable_rows(sides[side], orphans[side], kind) for side in SIDES
    )
    unmatched_df = count_by(old_df.columns, {"old": old_df, "new": new_df}).filter(
        F.least(*SIDES) == 0
    )
    store_column = F.when(F.col("old") > 0, "old").otherwise("new").alias("store")
    return Overwrite(
        DIFF_TABLES[kind], unmatched_df.select(store_column, *old_df.columns)
    )


def _summarize_differences(sides: dict[str, Alerts], diffs: Alerts) -> DataFrame:
    old_df, new_df = (
        sides[side].notifications.select("reference", F.struct("*").alias(side))
        for side in SIDES
    )
    count_inputs = {
        f"{kind}_only_{side}": getattr(diffs, kind).filter(F.col("store") == side)
        for kind in ("hazards", "countries")
        for side in SIDES
    }
    in_both = F.isnotnull("old") & F.isnotnull("new")
    diff_exprs = [
        F.when(in_both & ~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in NOTIFICATION_FIELDS
    ]
    differing_columns = F.sort_array(F.array_compact(F.array(*diff_exprs))).alias(
        "differing_columns"
    )
    only_in = (
        F.when(F.isnull("new"), "only_old")
        .when(F.isnull("old"), "only_new")
        .alias("only_in")
    )
    match_status = F.when(
        F.greatest(F.size("differing_columns"), *count_inputs) > 0, "different"
    ).otherwise("equal")
    return (
        old_df.join(new_df, "reference", "full")
        .select("reference", only_in, differing_columns)
        .join(count_by(["reference"], count_inputs), "reference", "left")
        .fillna(0, list(count_inputs))
        .select(
            "reference",
            "differing_columns",
            *count_inputs,
            F.coalesce("only_in", match_status).alias("verdict"),
        )
    )


def reconcile(old_path: str, new_path: str, output: Store) -> Snapshot:
    """Compare the published tables at two locations without modifying them, and commit the results to ``output``.

    ``reconciliation`` gets one row per alert: its ``differing_columns``, the counts of child rows on only one side,
    and a ``verdict`` of 'only_old', 'only_new', 'different' or 'equal'. The unmatched rows go to ``DIFF_TABLES``.
    """
    sides = {
        side: read_published_tables(output.spark, location)
        for side, location in zip(SIDES, (old_path, new_path))
    }
    orphans = dict(
        zip(
            SIDES,
            run_concurrently(
                output.spark,
                [partial(_find_orphan_references, sides[side]) for side in SIDES],
            ),
        )
    )
    snapshot = output.snapshot().write(
        *(partial(_build_diff_write, sides, orphans, kind) for kind in DIFF_TABLES)
    )
    summary = _summarize_differences(
        sides, Alerts(*map(snapshot.read, DIFF_TABLES.values()))
    )
    return snapshot.write(Overwrite(RECONCILIATION_TABLE, summary)).commit("reconcile")
