"""Use repeated alert downloads to detect stale records, build version history and schedule retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.functions.conversions import day_month_year
from larderwatch.ingest.documents import (
    DOWNLOAD_ORDER,
    filter_accepted,
    latest_and_rejected,
    latest_per_reference,
    rejected,
)
from larderwatch.operators.joins import skew_safe_join
from larderwatch.operators.runs import runs_of_equal_values

TRACKED_FIELDS = ("notification_status", "action_taken", "risk_decision")


def find_stale_alerts(documents: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return published alerts whose latest accepted document has a later ``last_update`` than the stored row."""
    latest = latest_per_reference(
        documents.select("reference", *DOWNLOAD_ORDER, "last_update", "risk_decision")
    )
    downloaded = latest.withColumn(
        "document_update", day_month_year(F.col("last_update"))
    )
    published = notifications.select(
        "reference",
        F.col("last_update").alias("stored_update"),
        F.coalesce("risk_decision", F.lit("")).alias("stored_risk"),
    )
    is_stale = F.col("stored_update").isNull() | (
        F.col("stored_update") < F.col("document_update")
    )
    return (
        downloaded.filter(F.col("document_update").isNotNull())
        .join(published, "reference")
        .filter(is_stale)
        .select(
            "reference",
            "fetch_id",
            "stored_update",
            "document_update",
            F.datediff("document_update", "stored_update").alias("days_behind"),
            (F.col("risk_decision") != F.col("stored_risk")).alias("risk_changed"),
        )
    )


def build_version_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each alert's status, action and risk, with a validity period per version."""
    versions = runs_of_equal_values(
        documents,
        "reference",
        TRACKED_FIELDS,
        time="fetched_at",
        tie_breaker="fetch_id",
    )
    return versions.withColumnsRenamed(
        {"run_no": "version_no", "row_count": "downloads"}
    )


def build_retry_queue(parsed: DataFrame, max_backoff_hours: int = 168) -> DataFrame:
    """Return the references whose latest download was rejected, with the next retry time for each.

    ``failures`` counts rejected downloads since the last valid one. Retries use exponential backoff,
    starting at one hour and doubling with each further failure, up to ``max_backoff_hours``.
    """
    attempts = materialize(
        latest_and_rejected(parsed.select("reference", *DOWNLOAD_ORDER, "reason")),
        "verdicts",
    )
    sort_key = F.struct(*DOWNLOAD_ORDER)
    successes = filter_accepted(attempts).select(
        "reference", sort_key.alias("last_success")
    )
    failure_stats = (
        skew_safe_join(rejected(attempts), successes, on=["reference"], how="left")
        .filter(F.col("last_success").isNull() | (sort_key > F.col("last_success")))
        .groupBy("reference")
        .agg(
            F.count("*").alias("failures"),
            F.max_by("reason", sort_key).alias("last_reason"),
            F.max("last_success.fetched_at").alias("last_success_at"),
            F.max("fetched_at").alias("last_failure_at"),
        )
    )
    backoff_hours = F.least(
        F.pow(2, F.col("failures") - 1), F.lit(max_backoff_hours)
    ).cast("int")
    return failure_stats.withColumn(
        "retry_at", F.timestamp_add("HOUR", backoff_hours, "last_failure_at")
    )
