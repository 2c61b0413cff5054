"""Incremental aggregates that stay correct when alerts are updated.

An updated alert may move out of the groups it was counted in, and a streaming aggregation can't retract rows. The
stream therefore only tracks each alert's current version. Each micro-batch adds its alerts' new contributions to the
stored totals and subtracts their previous contributions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.conversions import day_month_year
from larderwatch.functions.text import reporter_name
from larderwatch.ingest.documents import (
    DOWNLOAD_ORDER,
    filter_accepted,
    latest_per_reference,
)
from larderwatch.operators.groups import top_per_key
from larderwatch.plans import staging
from larderwatch.plans.merge import VERSION_ORDER, mergeable_notifications
from larderwatch.reports.indicators import alerts_per_year, join_gdp, reporter_and_year
from larderwatch.schemas import BIGINT, INT, ORIGIN, TEXT, schema
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Overwrite, Snapshot, Upsert
from larderwatch.streaming.runner import StreamJob

COUNTRY_TOTALS_TABLE = "live_country_totals"
GDP_MART_TABLE = "live_alerts_by_gdp"


@dataclass(frozen=True)
class _IncrementalAggregate:
    """An aggregate table maintained incrementally from a table of current alert versions.

    Attributes:
        versions: name of the table with one row per ``reference``.
        totals: name of the table with the ``key`` columns and summed measures, which must include ``alerts``.
        key: the grouping columns.
        contribution: maps alert versions to the rows they contribute to the totals.
    """

    versions: str
    totals: str
    key: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]

    def revise(self, before: Snapshot, new_versions: DataFrame) -> Snapshot:
        """Upsert the new versions and update the totals, dropping groups with no remaining alerts."""
        after = before.write(
            Upsert(
                self.versions,
                new_versions,
                ["reference"],
                partition_by=REFERENCE_PARTITION_EXPR,
            )
        )
        upserted = after.last_written(self.versions)
        previous = before.read(
            self.versions, collect_partition_names(upserted, REFERENCE_PARTITION_EXPR)
        ).join(upserted, "reference", "left_semi")

        totals = before.read(self.totals)
        measures = [name for name in totals.columns if name not in self.key]
        retractions = self.contribution(previous).withColumns(
            {name: -F.col(name) for name in measures}
        )
        combined = totals.unionByName(self.contribution(upserted)).unionByName(
            retractions
        )
        updated_totals = combined.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return after.write(
            Overwrite(self.totals, updated_totals.filter(F.col("alerts") > 0))
        )


def _summarize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``countries``, deduplicated per role, and the hazard ``categories`` count used as a weight."""
    country_roles = F.transform(
        staging.filter_valid_children("countries"),
        lambda row: F.struct(
            row["country"].alias("name"),
            (row["flag_type"] == ORIGIN).alias("is_origin"),
        ),
    )
    reporter = F.array(reporter_name(F.col("notification_from")))
    category_count = F.size(
        F.array_distinct(staging.filter_valid_children("hazards")["hazard_category"])
    )
    return documents.withColumn(
        "flagged", F.array_distinct(country_roles)["name"]
    ).select(
        "reference",
        *DOWNLOAD_ORDER,
        F.year(day_month_year(F.col("notification_date"))).alias("alert_year"),
        F.when(F.size("flagged") > 0, F.col("flagged"))
        .otherwise(reporter)
        .alias("countries"),
        F.greatest(category_count, F.lit(1)).alias("categories"),
    )


def _get_country_contributions(alerts: DataFrame) -> DataFrame:
    is_first_occurrence = (
        F.array_position("countries", F.col("country")) == F.col("place") + 1
    )
    exploded = alerts.select("*", F.posexplode("countries").alias("place", "country"))
    measures = [
        F.col("categories").alias("num_instances"),
        is_first_occurrence.cast("int").alias("alerts"),
    ]
    return exploded.select("country", "alert_year", *measures).dropna()


def _get_reporter_contributions(alerts: DataFrame) -> DataFrame:
    return alerts.select("country", "year", F.lit(1).alias("alerts"))


_COUNTRY_AGGREGATE = _IncrementalAggregate(
    "live_alert_countries",
    COUNTRY_TOTALS_TABLE,
    ("country", "alert_year"),
    _get_country_contributions,
)
_REPORTER_AGGREGATE = _IncrementalAggregate(
    "live_alert_reporters",
    "live_reporters",
    ("country", "year"),
    _get_reporter_contributions,
)


def country_totals(downloads: DataFrame) -> StreamJob:
    """Maintain ``live_country_totals``: instance and alert counts per country and year, from the latest valid documents."""
    accepted = filter_accepted(staging.parse_publishable(downloads))
    latest_versions = latest_per_reference(_summarize_documents(accepted)).drop(
        *DOWNLOAD_ORDER
    )
    schemas = {
        _COUNTRY_AGGREGATE.versions: latest_versions.schema,
        _COUNTRY_AGGREGATE.totals: schema(
            country=TEXT, alert_year=INT, num_instances=BIGINT, alerts=BIGINT
        ),
    }
    return StreamJob(
        "country totals", latest_versions, _COUNTRY_AGGREGATE.revise, schemas
    )


def alerts_by_gdp(
    staged: DataFrame, notifications: DataFrame, gdp: DataFrame
) -> StreamJob:
    """Maintain ``live_alerts_by_gdp``: the mart over ``notifications`` merged with a stream of staged rows."""
    versions = reporter_and_year(
        mergeable_notifications(staged), "reference", *VERSION_ORDER
    )
    latest_versions = top_per_key(versions, ["reference"], VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    initial_writes = [
        Overwrite(
            _REPORTER_AGGREGATE.versions,
            reporter_and_year(notifications, "reference"),
            partition_by=REFERENCE_PARTITION_EXPR,
        ),
        Overwrite(_REPORTER_AGGREGATE.totals, alerts_per_year(notifications)),
        Overwrite(GDP_MART_TABLE, join_gdp(alerts_per_year(notifications), gdp)),
    ]

    def apply_batch(before: Snapshot, batch: DataFrame) -> Snapshot:
        after = _REPORTER_AGGREGATE.revise(before, batch)
        return after.write(
            Overwrite(
                GDP_MART_TABLE, join_gdp(after.read(_REPORTER_AGGREGATE.totals), gdp)
            )
        )

    return StreamJob(
        "alerts by GDP", latest_versions, apply_batch, first_writes=initial_writes
    )
