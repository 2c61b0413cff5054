"""Compute the changes needed to upsert staged rows into the published tables. This module performs no writes.

A merge plan with one row per reference is built first, using aggregation alone. Later steps join against that plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.conversions import day_month_year
from larderwatch.functions.text import is_valid_reference
from larderwatch.operators.groups import count_by, top_per_key, union_all
from larderwatch.operators.ids import id_high_water_mark, with_new_ids
from larderwatch.operators.joins import prefilter_by_keys, skew_safe_join
from larderwatch.plans.quality import quarantine_rows
from larderwatch.schemas import (
    DISTRIBUTION,
    HAZARD_FIELDS,
    NOTIFICATION_FIELDS,
    ORIGIN,
    PRIMARY_KEYS,
    Alerts,
)

# Sort key for a reference's staged versions; the row that sorts highest is published.
VERSION_ORDER = ("last_update", "stage_id")
# Separator between day, month and year in each staged date column.
DATE_SEPARATORS = {"notification_date": "/", "last_update": "/", "sampling_date": "-"}


@dataclass(frozen=True)
class MergeRules:
    """Options for handling conflicts, duplicates and missing child rows during a publish.

    Attributes:
        strict: reject conflicting versions and unparseable dates, instead of keeping the latest and storing null.
        distinct_hazards: deduplicate each alert's staged hazard rows.
        distinct_countries: deduplicate each alert's staged country rows.
        whole_alerts: treat a staged alert as complete, deleting its rows from child tables it has no staged rows for.
    """

    strict: bool = False
    distinct_hazards: bool = True
    distinct_countries: bool = False
    whole_alerts: bool = False


DEFAULT_RULES = MergeRules()


def _parse_date(name: str) -> Column:
    return day_month_year(F.col(name), DATE_SEPARATORS[name])


def _latest_stage_id() -> Column:
    return F.max(F.struct(*VERSION_ORDER))["stage_id"].alias("winner_stage_id")


def mergeable_notifications(staged: DataFrame) -> DataFrame:
    """Keep staged notifications with a valid reference and parse their dates. Unparseable dates become null."""
    dates = {name: _parse_date(name) for name in ("notification_date", "last_update")}
    return staged.filter(is_valid_reference(F.col("reference"))).withColumns(dates)


def publishable_hazards(staged: DataFrame) -> DataFrame:
    """Select the published columns from staged hazards and parse the sampling date."""
    return staged.select("reference", *HAZARD_FIELDS).withColumn(
        "sampling_date", _parse_date("sampling_date")
    )


def publishable_countries(staged: DataFrame) -> DataFrame:
    """Select the published columns from staged countries, mapping every role other than origin to distribution."""
    role = F.when(F.col("flag_type") == ORIGIN, ORIGIN).otherwise(DISTRIBUTION)
    return staged.select("reference", "country", role.alias("flag_type"))


def plan_merge(staged: Alerts, notifications: DataFrame) -> DataFrame:
    """Build the merge plan, with one row per affected reference.

    Each row has the staged counts ``notification_rows``, ``hazard_rows`` and ``country_rows``, the id of the latest
    notification version (``winner_stage_id``) and whether the versions differ (``has_conflict``). The ``outcome``
    is 'inserted' or 'updated' if a valid notification is staged. If only child rows are staged, it is 'kept' when
    a published notification exists, and otherwise 'orphan', meaning the child rows are dropped.
    """
    candidates = mergeable_notifications(staged.notifications)
    # xxhash64 skips nulls, so include a null indicator for each field.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in NOTIFICATION_FIELDS)
    latest_df = (
        candidates.selectExpr(
            "reference", *VERSION_ORDER, f"xxhash64({hash_inputs}) AS content"
        )
        .groupBy("reference")
        .agg(
            _latest_stage_id(),
            (F.min("content") != F.max("content")).alias("has_conflict"),
        )
    )
    count_inputs = {
        "notification_rows": candidates,
        "hazard_rows": staged.hazards,
        "country_rows": staged.countries,
    }
    stored = prefilter_by_keys(
        notifications, union_all(df.select("reference") for df in staged), "reference"
    )
    is_staged = F.col("notification_rows") > 0
    is_stored = F.col("stored_rows") > 0
    outcome = (
        F.when(is_staged & is_stored, "updated")
        .when(is_staged, "inserted")
        .when(is_stored, "kept")
    )
    return (
        count_by(["reference"], {**count_inputs, "stored_rows": stored})
        .filter(F.greatest(*count_inputs) > 0)
        .select(
            "reference", outcome.otherwise("orphan").alias("outcome"), *count_inputs
        )
        .join(latest_df, "reference", "left")
        .fillna({"has_conflict": False})
    )


def _get_orphan_references(plan: DataFrame) -> DataFrame:
    return plan.filter(F.col("outcome") == "orphan").select("reference")


def get_references_to_replace(
    table: str, plan: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return the references whose existing rows in a published table are superseded by staged data."""
    if table == "notifications":
        return plan.filter(F.col("outcome") == "updated").select("reference")
    is_replaced = (
        F.col("hazard_rows" if table == "notification_hazards" else "country_rows") > 0
    )
    if rules.whole_alerts:
        is_replaced |= F.col("notification_rows") > 0
    return plan.filter(is_replaced).select("reference")


def build_rows_to_insert(
    table: str,
    plan: DataFrame,
    staged: Alerts,
    stored: DataFrame,
    rules: MergeRules,
    max_other_id: int = 0,
) -> DataFrame:
    """Build the rows that a merge inserts into a published table. Child rows get new ids.

    ``stored`` must include every row being replaced, and no row outside it may have an id above ``max_other_id``.
    """
    if table == "notifications":
        latest_ids = plan.select(F.col("winner_stage_id").alias("stage_id"))
        latest_df = mergeable_notifications(staged.notifications).join(
            latest_ids, "stage_id", "left_semi"
        )
        return latest_df.select("reference", *NOTIFICATION_FIELDS)
    if table == "notification_hazards":
        child_df = publishable_hazards(staged.hazards)
        deduplicate = rules.distinct_hazards
    else:
        child_df = publishable_countries(staged.countries)
        deduplicate = rules.distinct_countries
    # Continue from the maximum id of the retained rows, not all stored rows, so a repeated publish gets the same ids.
    max_ids = stored.groupBy("reference").agg(
        id_high_water_mark(PRIMARY_KEYS[table]).alias("top")
    )
    retained_max_ids = max_ids.join(
        get_references_to_replace(table, plan, rules), "reference", "left_anti"
    )
    first_id = retained_max_ids.agg(
        F.greatest(F.max("top"), F.lit(max_other_id)) + 1
    ).scalar()
    keyed_df = with_new_ids(child_df, PRIMARY_KEYS[table], first_id, deduplicate)
    insert_df = skew_safe_join(
        keyed_df,
        _get_orphan_references(plan),
        on=["reference"],
        how="left_anti",
        sized_by=child_df,
    )
    return insert_df.select(*keyed_df.columns)


def build_quarantine_rows(plan: DataFrame, staged: Alerts) -> DataFrame:
    """Build a quarantine row for each reason that publishing drops a staged row or nulls one of its values."""

    def flag_bad_date(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull() & _parse_date(name).isNull(), f"bad_{name}"
        )

    def to_quarantine(table: str, df: DataFrame, *reasons: Column) -> DataFrame:
        return quarantine_rows(
            df.withColumn("reason", F.explode(F.array(*reasons))).drop("orphan"), table
        )

    def with_orphan_flag(child_df: DataFrame) -> DataFrame:
        orphan_flags = _get_orphan_references(plan).withColumn(
            "orphan", F.lit("orphan")
        )
        return skew_safe_join(child_df, orphan_flags, on=["reference"], how="left")

    reference_reason = F.when(
        ~is_valid_reference(F.col("reference")), "short_reference"
    )
    date_reasons = [flag_bad_date("notification_date"), flag_bad_date("last_update")]
    return union_all(
        [
            to_quarantine(
                "staged_notifications",
                staged.notifications,
                reference_reason,
                *date_reasons,
            ),
            to_quarantine(
                "staged_hazards",
                with_orphan_flag(staged.hazards),
                F.col("orphan"),
                flag_bad_date("sampling_date"),
            ),
            to_quarantine(
                "staged_countries", with_orphan_flag(staged.countries), F.col("orphan")
            ),
        ]
    )


def summarize_problems(problems: DataFrame) -> DataFrame:
    """Count quarantine rows by table, reference and problem, with the first and last batch id."""
    return problems.groupBy(
        "table_name", "reference", F.col("reason").alias("problem")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def find_conflicting_versions(staged: DataFrame) -> DataFrame:
    """Find references with conflicting staged versions, with the differing columns and the latest version's id."""
    candidates = mergeable_notifications(staged)
    versions = candidates.groupBy("reference", *NOTIFICATION_FIELDS).agg(
        F.count("*").alias("copies"), F.max("stage_id").alias("stage_id")
    )
    diff_exprs = [
        F.expr(
            f"CASE WHEN min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)) THEN '{name}' END"
        )
        for name in sorted(NOTIFICATION_FIELDS)
    ]
    conflicts = versions.groupBy("reference").agg(
        F.sum("copies").alias("staged_rows"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *diff_exprs).alias("differing_columns"),
        _latest_stage_id(),
    )
    batch_counts = candidates.groupBy("reference").agg(
        F.count_distinct("batch_id").alias("batches")
    )
    return (
        conflicts.filter(F.col("versions") > 1)
        .join(batch_counts, "reference")
        .select(
            "reference",
            "staged_rows",
            "versions",
            "batches",
            "differing_columns",
            "winner_stage_id",
        )
    )


def find_changed_values(staged: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return one row per published value that the merge would change, with the old and new values as strings."""
    versions = mergeable_notifications(staged).select(
        "reference", *NOTIFICATION_FIELDS, "stage_id"
    )
    latest_df = top_per_key(versions, ["reference"], VERSION_ORDER)
    joined_df = notifications.alias("old").join(latest_df.alias("new"), "reference")
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})"
        for name in NOTIFICATION_FIELDS
    )
    unpivoted_df = joined_df.selectExpr(
        "reference",
        f"stack({len(NOTIFICATION_FIELDS)}, {stack_args}) AS (column_name, old_value, new_value)",
        "stage_id",
    )
    return unpivoted_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
