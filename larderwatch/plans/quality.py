"""Data quality checks and audits for constraints that Parquet tables can't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.operators.groups import count_by, union_all
from larderwatch.schemas import (
    PRIMARY_KEYS,
    PUBLISHED_TABLES,
    STAGED_TABLES,
    Alerts,
    get_length_limits,
)

REQUIRED_COLUMNS = ("reference", "hazard_id", "flag_id", "flag_type")


def is_too_long(table: str) -> Column:
    """Return a predicate that is true when any string column exceeds its length limit in the given table."""
    return F.expr(
        " OR ".join(
            f"length({name}) > {limit}"
            for name, limit in get_length_limits(table).items()
        )
    )


def quarantine_rows(rows: DataFrame, table: str) -> DataFrame:
    """Convert rows with a non-null ``reason`` to the shared quarantine schema, serializing raw values as JSON."""
    return rows.filter("reason IS NOT NULL").selectExpr(
        f"'{table}' AS table_name",
        "batch_id",
        (
            "fetch_id"
            if "fetch_id" in rows.columns
            else "CAST(NULL AS BIGINT) AS fetch_id"
        ),
        "reference",
        "reason",
        "to_json(struct(* EXCEPT (reason)), map('ignoreNullFields', 'false')) AS raw_values",
    )


def _build_check_result(
    name: str, table: str, rows_checked: Column, violations: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.zeroifnull(rows_checked).alias("rows_checked"),
        F.zeroifnull(violations).alias("violations"),
    )


def _run_checks(rows: DataFrame, *checks: Column) -> DataFrame:
    return rows.agg(F.array(*checks).alias("results")).select(F.inline("results"))


def _check_values(table: str, rows: DataFrame) -> DataFrame:
    is_missing_required = reduce(
        or_, [F.isnull(name) for name in REQUIRED_COLUMNS if name in rows.columns]
    )
    return _run_checks(
        rows,
        _build_check_result(
            "null_required", table, F.count("*"), F.count_if(is_missing_required)
        ),
        _build_check_result(
            "too_long", table, F.count("*"), F.count_if(is_too_long(table))
        ),
    )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows checked and the violations per check and table, given the six alert tables keyed by name.

    Each table's rows are counted per reference in one aggregation, which avoids a join per foreign key.
    """

    def check_duplicates(table: str) -> Column:
        return _build_check_result(
            "duplicate_key",
            table,
            F.sum(table),
            F.sum(F.greatest(F.col(table) - 1, F.lit(0))),
        )

    def check_orphans(table: str, *parents: str) -> Column:
        has_parent = F.col("reference").isNotNull() & (sum(map(F.col, parents)) > 0)
        return _build_check_result(
            "orphan", table, F.sum(table), F.sum(F.when(~has_parent, F.col(table)))
        )

    reference_checks = _run_checks(
        count_by(["reference"], tables),
        check_duplicates("notifications"),
        check_duplicates("staged_notifications"),
        *(check_orphans(table, "notifications") for table in PUBLISHED_TABLES[1:]),
        *(
            check_orphans(table, "notifications", "staged_notifications")
            for table in STAGED_TABLES[1:]
        ),
    )
    child_dfs = {
        table: tables[table].withColumnRenamed(PRIMARY_KEYS[table], "id")
        for table in PUBLISHED_TABLES[1:]
    }
    id_checks = _run_checks(
        count_by(["id"], child_dfs), *map(check_duplicates, child_dfs)
    )
    return union_all(
        [
            reference_checks,
            id_checks,
            *(_check_values(table, df) for table, df in tables.items()),
        ]
    )


def audit_batches(staged: Alerts, notifications: DataFrame) -> DataFrame:
    """Report, per staging table and batch, the row counts before and after and the number of first-seen references."""
    group_keys = ["table_name", "batch_id"]
    tables = dict(zip(STAGED_TABLES, staged))
    # Every batch gets a row for all three tables, including those it added nothing to.
    row_counts = count_by(["batch_id"], tables).unpivot(
        "batch_id", list(tables), "table_name", "rows_added"
    )
    labelled_dfs = [
        df.select(F.lit(name).alias("table_name"), "batch_id", "reference")
        for name, df in tables.items()
    ]
    first_seen_df = (
        union_all(labelled_dfs)
        .groupBy("table_name", "reference")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(
            notifications.select("reference", F.lit(True).alias("is_published")),
            "reference",
            "left",
        )
        .select(*group_keys, F.isnull("is_published").alias("is_unpublished"))
    )
    audit_df = (
        row_counts.unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_added").alias("rows_added"),
            F.count("is_unpublished").alias("new_references"),
            F.count_if("is_unpublished").alias("unpublished_references"),
        )
        .withColumn(
            "rows_after",
            F.sum("rows_added").over(
                Window.partitionBy("table_name").orderBy("batch_id")
            ),
        )
    )
    rows_before = (F.col("rows_after") - F.col("rows_added")).alias("rows_before")
    return audit_df.select(
        *group_keys,
        rows_before,
        "rows_added",
        "rows_after",
        "new_references",
        "unpublished_references",
    )


def summarize_store(alerts: Alerts) -> DataFrame:
    """Return one row with the published tables' row counts, their high-water mark and the years they cover."""
    year = F.year("notification_date")
    summary = alerts.notifications.agg(
        F.count("*").alias("notification_rows"),
        F.max("reference").alias("max_reference"),
        F.max("notification_date").alias("high_water_mark"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.sort_array(F.collect_set(year)).alias("alert_years"),
    )
    return summary.select(
        "notification_rows",
        alerts.hazards.agg(F.count("*")).scalar().alias("hazard_rows"),
        alerts.countries.agg(F.count("*")).scalar().alias("country_rows"),
        *summary.columns[1:],
    )
