"""Wrappers that run the store jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

These are dry runs: a job runs in full against a scratch store that starts as a copy of the folder's
tables, and the result is read back from that store. The folder itself is never modified. To run a job on
your own store, call it directly or use the command line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.execution import (
    materialize,
    new_scratch_path,
    create_small_dataframe,
    ensure_parallelism,
)
from larderwatch.functions.text import pad_or_truncate
from larderwatch.operators.groups import count_by, union_all
from larderwatch.plans import (
    backfill,
    lifecycle,
    loads,
    merge,
    quality,
    reconciling,
    repair,
    staging,
)
from larderwatch.plans.lifecycle import published, create_scratch_store
from larderwatch.schemas import (
    ALERT_TABLES,
    BIGINT,
    BOOLEAN,
    PUBLISHED_TABLES,
    STAGED_TABLES,
    TEXT,
    schema,
)
from larderwatch.sources.landing import write_json_lines
from larderwatch.sources.store import Overwrite, Snapshot, open_store
from larderwatch.sources.tables import (
    read_published_tables,
    read_staging_tables,
    read_table,
    read_tables,
)

# Field widths of the fixed-width export.
FIELD_WIDTHS = {
    "subject": 30,
    "product": 255,
    "product_category": 255,
    "risk_decision": 255,
    "distribution_status": 1000,
}

HEADLINE_COLUMNS = (
    "reference",
    "subject",
    "notification_date",
    "last_update",
    "risk_decision",
)
_NOTIFICATION_TABLES = ("notifications", "staged_notifications")


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table creation twice on a store with only the two notification tables, and list the columns of all six."""
    store = create_scratch_store(spark, data_dir, _NOTIFICATION_TABLES)
    lifecycle.create_tables(store)
    lifecycle.create_tables(store)
    return lifecycle.describe_tables(store.snapshot())


def clear_tables(
    spark: SparkSession,
    data_dir: str,
    actions: Sequence[str] = ("truncate", "all", "delete"),
) -> DataFrame:
    """Run clear actions in order on a full copy of the alert tables, reporting their state before and after each."""
    store = create_scratch_store(spark, data_dir, ALERT_TABLES, link=False)
    result_schema = schema(
        action_name=TEXT,
        table_name=TEXT,
        rows_before=BIGINT,
        exists_after=BOOLEAN,
        rows_after=BIGINT,
    )
    records = []
    for action in actions:
        before = store.snapshot()
        lifecycle.clear_tables(store, action)
        after = store.snapshot()
        for table in ALERT_TABLES:
            values = (
                action,
                table,
                before.count(table),
                table in after,
                after.count(table),
            )
            records.append(dict(zip(result_schema.fieldNames(), values)))
    return create_small_dataframe(spark, records, result_schema)


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed download into empty staging tables, and count each document's staged and rejected rows."""
    after = staging.stage_documents(
        open_store(spark), read_table(spark, data_dir, "alert_documents")
    )
    return staging.count_rows_per_document(after, staging.next_batch_id(after) - 1)


def load_between(
    spark: SparkSession,
    data_dir: str,
    min_date: str = "2020-01-01",
    max_date: str = "2021-02-01",
) -> DataFrame:
    """Load the alerts listed between two dates, and return the outcome for each."""
    return loads.load_between(
        create_scratch_store(spark, data_dir, PUBLISHED_TABLES),
        data_dir,
        min_date,
        max_date,
    ).fates()


def backfill_months(
    spark: SparkSession, data_dir: str, newest_year: int = 2006, years: int = 10
) -> DataFrame:
    """Backfill past years into staging month by month, and return the counts for each monthly window."""
    return backfill.backfill(open_store(spark), data_dir, newest_year, years)


def backfill_gaps(
    spark: SparkSession, data_dir: str, newest_year: int = 2006, years: int = 10
) -> DataFrame:
    """Find the alerts that a backfill of these years misses because its windows exclude December and month ends."""
    return backfill.find_missed_references(
        read_table(spark, data_dir, "listing_pages"), newest_year, years
    )


def _rebuild_store(spark: SparkSession, data_dir: str) -> Snapshot:
    landing_dir = new_scratch_path(spark, "landing")
    write_json_lines(
        ensure_parallelism(read_table(spark, data_dir, "alert_documents")),
        landing_dir,
        compressed=True,
    )
    return loads.rebuild(open_store(spark), landing_dir)


def reconcile_stores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the published tables with a store that is rebuilt from the downloads, alert by alert."""
    rebuilt_path = _rebuild_store(spark, data_dir).store.location
    return reconciling.reconcile(
        data_dir, rebuilt_path, open_store(spark, output)
    ).read(reconciling.RECONCILIATION_TABLE)


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphans, placeholder dates and duplicate child rows, and report the changes per reference."""
    return repair.repair_store(
        create_scratch_store(spark, data_dir, PUBLISHED_TABLES)
    ).effects()


def _compare_row_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare row counts between two snapshots: per batch for staging tables, and in total for published tables."""

    def select_batch_keys(snapshot: Snapshot) -> DataFrame:
        df = union_all(
            snapshot.read(table).select(F.lit(table), "batch_id")
            for table in STAGED_TABLES
        )
        return df.toDF("table_name", "batch_id")

    staged = count_by(
        ["table_name", "batch_id"],
        {
            "rows_before": select_batch_keys(before),
            "rows_after": select_batch_keys(after),
        },
    )
    totals = [
        {
            "table_name": table,
            "rows_before": before.count(table),
            "rows_after": after.count(table),
        }
        for table in PUBLISHED_TABLES
    ]
    return staged.union(
        create_small_dataframe(before.spark, totals, staged.schema.toNullable())
    )


def merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a publish, returning the row counts, latest version and outcome for each staged reference."""
    return merge.plan_merge(
        read_staging_tables(spark, data_dir),
        read_table(spark, data_dir, "notifications"),
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references with conflicting staged versions, which a strict merge would reject."""
    return merge.find_conflicting_versions(
        read_table(spark, data_dir, "staged_notifications")
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, returning each published value that the staged data would change."""
    return merge.find_changed_values(
        *read_tables(spark, data_dir, "staged_notifications", "notifications")
    )


def staging_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize by reference what publishing would drop or set to null. Raw rows go to ``staging_problems``."""
    plan = materialize(
        merge_plan(spark, data_dir).select("reference", "outcome"), "plan"
    )
    quarantine_write = Overwrite(
        "staging_problems",
        merge.build_quarantine_rows(plan, read_staging_tables(spark, data_dir)),
    )
    snapshot = (
        open_store(spark, output)
        .snapshot()
        .write(quarantine_write)
        .commit("inspect staging")
    )
    return merge.summarize_problems(snapshot.read(quarantine_write.table))


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key, not-null and length violations in the six alert tables."""
    return quality.check_constraints(
        dict(zip(ALERT_TABLES, read_tables(spark, data_dir, *ALERT_TABLES)))
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging load history: row counts before and after each batch, and its number of new alerts."""
    return quality.audit_batches(
        read_staging_tables(spark, data_dir),
        read_table(spark, data_dir, "notifications"),
    )


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published tables' row counts, their high-water mark and the years they cover."""
    return quality.summarize_store(read_published_tables(spark, data_dir))


def fixed_width_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate notification text columns for a target that requires fixed-width fields."""
    fixed_width_columns = [
        pad_or_truncate(F.col(name), width).alias(name)
        for name, width in FIELD_WIDTHS.items()
    ]
    return read_table(spark, data_dir, "notifications").select(
        "reference", *fixed_width_columns
    )
