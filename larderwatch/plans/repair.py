"""Repair orphan rows, placeholder dates and duplicate child rows left in the published tables by earlier loads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.operators.groups import count_by, union_all
from larderwatch.operators.joins import skew_safe_join
from larderwatch.plans.lifecycle import LAST_RESET, STORE_SCHEMAS, published
from larderwatch.schemas import DATE, PLACEHOLDER_DATE, PRIMARY_KEYS, PUBLISHED_TABLES
from larderwatch.sources.partitions import REFERENCE_PARTITION_EXPR
from larderwatch.sources.store import Append, Overwrite, Snapshot, Store

# Maps each child table to the table that archives its removed rows unmodified, with the reason and commit version.
REMOVED_ROWS = {
    "notification_hazards": "removed_hazards",
    "notification_countries": "removed_countries",
}


def _date_columns(rows: DataFrame) -> list[str]:
    return [field.name for field in rows.schema if field.dataType == DATE]


def _find_placeholder_dates(rows: DataFrame) -> DataFrame:
    """Return one row per placeholder date, with its ``reference``."""
    return rows.unpivot("reference", _date_columns(rows), "name", "day").filter(
        F.col("day") == PLACEHOLDER_DATE
    )


@dataclass(frozen=True)
class RepairResult:
    """Snapshots of the store before and after a repair."""

    before: Snapshot
    after: Snapshot

    def effects(self) -> DataFrame:
        """Summarize nulled dates, removed rows, and resulting dates and child counts per reference in any table."""
        old_tables = published(self.before)
        new_tables = published(self.after)
        hazards_removed, countries_removed = map(
            self.after.last_written, REMOVED_ROWS.values()
        )
        dfs_to_count = {
            "dates_blanked": union_all(
                map(
                    _find_placeholder_dates,
                    (old_tables.notifications, old_tables.hazards),
                )
            ),
            "hazards_removed": hazards_removed,
            "countries_removed": countries_removed,
            "hazard_rows": new_tables.hazards,
            "country_rows": new_tables.countries,
            "parents": new_tables.notifications,
        }
        return (
            count_by(["reference"], dfs_to_count)
            .join(new_tables.notifications, "reference", "left")
            .select(
                "reference",
                F.when(F.col("parents") > 0, F.col("dates_blanked"))
                .otherwise(0)
                .alias("dates_blanked"),
                "hazards_removed",
                "countries_removed",
                "notification_date",
                "last_update",
                "hazard_rows",
                "country_rows",
            )
        )


def _build_repair_write(before: Snapshot, table: str) -> Overwrite:
    existing_df = before.read(table)
    primary_key = PRIMARY_KEYS[table]
    rows = existing_df.withColumns(
        {
            name: F.nullif(name, F.lit(PLACEHOLDER_DATE))
            for name in _date_columns(existing_df)
        }
    )
    if table in REMOVED_ROWS:
        deduped_df = (
            rows.groupBy(*rows.drop(primary_key).columns)
            .agg(F.min(primary_key).alias(primary_key))
            .select(*existing_df.columns)
        )
        parent_keys = before.read("notifications").select("reference")
        rows = skew_safe_join(
            deduped_df,
            parent_keys,
            on=["reference"],
            how="left_semi",
            sized_by=existing_df,
        )
    return Overwrite(
        table, rows.select(*existing_df.columns), partition_by=REFERENCE_PARTITION_EXPR
    )


def _build_removed_rows_write(
    before: Snapshot, repaired: Snapshot, table: str
) -> Append:
    existing_df = before.read(table)
    removed_df = existing_df.join(
        repaired.read(table), PRIMARY_KEYS[table], "left_anti"
    )
    parent_keys = before.read("notifications").select(
        "reference", F.lit("repeated").alias("reason")
    )
    with_reason_df = skew_safe_join(
        removed_df, parent_keys, on=["reference"], how="left", sized_by=existing_df
    ).fillna("orphan", "reason")
    version = F.lit(before.version + 1).cast("bigint").alias("version")
    return Append(
        REMOVED_ROWS[table],
        with_reason_df.select(version, "reason", *existing_df.columns),
    )


def repair_store(store: Store) -> RepairResult:
    """Repair the three published tables in one commit. The repair is idempotent.

    Deletes child rows that have no parent notification and replaces placeholder dates with null. Child rows are then
    deduplicated on all columns except the id, keeping the row with the lowest id.
    """
    before = store.snapshot().create(
        {table: STORE_SCHEMAS[table] for table in PUBLISHED_TABLES}
    )
    repaired = before.write(
        *(partial(_build_repair_write, before, table) for table in PUBLISHED_TABLES)
    )
    after = repaired.write(
        *(
            partial(_build_removed_rows_write, before, repaired, table)
            for table in REMOVED_ROWS
        )
    )
    return RepairResult(
        before,
        after.mark(LAST_RESET, before.version + 1).commit(
            "repair", audit=PUBLISHED_TABLES
        ),
    )
