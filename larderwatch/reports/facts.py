"""Build and refresh the dashboard's fact table.

The grain is one *instance* per alert, flagged country and role, and hazard category. An alert with three
countries and two hazard categories produces six instances, so instance totals are not alert counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.functions.text import reporter_name
from larderwatch.operators.groups import count_by
from larderwatch.operators.joins import prefilter_by_keys
from larderwatch.plans.lifecycle import LAST_PUBLISH, LAST_RESET, published
from larderwatch.plans.publishing import published_since
from larderwatch.schemas import DISTRIBUTION, ORIGIN, Alerts
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Overwrite, Snapshot, Upsert

FACT_TABLE = "alert_fact"
# Snapshot mark recording the store version whose published tables the fact table reflects.
FACTS_AS_OF = "facts_as_of"


def alert_instances(alerts: Alerts) -> DataFrame:
    """Expand the published alerts into one row per instance, retaining the alert's ``reference``.

    Alerts without countries or hazards get nulls in those columns, and ``country`` falls back to the reporter.
    Each child table is shuffled once, as one set of names per alert. Map-side aggregation reduces a hot key to a
    set bounded by the number of countries or categories, and the joins are one-to-one.
    """
    role = F.when(
        F.isnotnull("country") & F.col("flag_type").isin(ORIGIN, DISTRIBUTION),
        F.col("flag_type"),
    )
    flag_set = F.collect_set(F.struct("country", role.alias("role"))).alias("flags")
    # collect_set drops nulls, so wrap the value in a struct to preserve them.
    category_set = F.collect_set(F.struct("hazard_category"))["hazard_category"].alias(
        "categories"
    )

    def fill_missing_country(flag: Column) -> Column:
        return flag.withField("country", F.coalesce(flag["country"], "reported_by"))

    country = F.col("flag.country")
    role = F.col("flag.role")
    return (
        alerts.notifications.withColumn(
            "reported_by", reporter_name(F.col("notification_from"))
        )
        .withColumn("alert_year", F.year("notification_date"))
        .join(alerts.countries.groupBy("reference").agg(flag_set), "reference", "left")
        .join(
            alerts.hazards.groupBy("reference").agg(category_set), "reference", "left"
        )
        .withColumn(
            "flag",
            F.explode_outer(
                F.array_distinct(F.transform("flags", fill_missing_country))
            ),
        )
        .select(
            "reference",
            F.coalesce(country, "reported_by").alias("country"),
            F.when(role == ORIGIN, country).alias("origin"),
            F.when(role == DISTRIBUTION, country).alias("distribution"),
            "reported_by",
            "alert_year",
            "notification_category",
            F.explode_outer("categories").alias("hazard_category"),
            "product_category",
            F.lit(1).cast("bigint").alias("num_instances"),
        )
    )


def are_facts_current(snapshot: Snapshot) -> bool:
    """Return whether the fact table exists and is up to date with the snapshot's published tables."""
    facts_version = snapshot.marks.get(FACTS_AS_OF)
    return facts_version is not None and all(
        snapshot.marks.get(mark, 0) <= facts_version
        for mark in (LAST_PUBLISH, LAST_RESET)
    )


def list_stored_years(snapshot: Snapshot) -> list[int]:
    """List the fact table's years in ascending order. Uses partition names, so no data is scanned."""
    return sorted(
        int(name)
        for name in snapshot.tables[FACT_TABLE].partition_names()
        if name.isdigit()
    )


def read_facts(snapshot: Snapshot, years: Iterable[int]) -> DataFrame:
    """Read the fact table partitions for the given years, without listing files in other partitions."""
    return snapshot.read(FACT_TABLE, set(map(str, years)))


def build_facts(snapshot: Snapshot, alerts: Alerts | None = None) -> Snapshot:
    """Rebuild and commit the full fact table from ``alerts``, defaulting to the snapshot's published tables."""
    instances = alert_instances(published(snapshot) if alerts is None else alerts)
    after = snapshot.write(Overwrite(FACT_TABLE, instances, partition_by="alert_year"))
    return after.mark(FACTS_AS_OF, snapshot.version if alerts is None else None).commit(
        "build facts", [FACT_TABLE]
    )


def refresh_facts(snapshot: Snapshot) -> Snapshot:
    """Incrementally upsert the facts for references published since the last refresh, in one commit.

    Does nothing if the facts are current. Runs a full rebuild if there are none or the tables were rewritten in bulk.
    """
    if are_facts_current(snapshot):
        return snapshot
    facts_version = snapshot.marks.get(FACTS_AS_OF)
    if facts_version is None or facts_version < snapshot.marks.get(LAST_RESET, 0):
        return build_facts(snapshot)
    changed_keys = materialize(
        published_since(snapshot, facts_version).select("reference").distinct(),
        "touched",
    )
    notifications, hazards, countries = published(
        snapshot, collect_partition_names(changed_keys, REFERENCE_PARTITION_EXPR)
    )
    changed_alerts = Alerts(
        notifications.join(changed_keys, "reference", "left_semi"),
        prefilter_by_keys(hazards, changed_keys, "reference"),
        prefilter_by_keys(countries, changed_keys, "reference"),
    )
    # An alert's year may have changed, so check the existing facts to find which partitions need rewriting.
    stale_keys = (
        snapshot.read(FACT_TABLE)
        .join(changed_keys, "reference", "left_semi")
        .select("reference", "alert_year")
    )
    upsert = Upsert(
        FACT_TABLE,
        alert_instances(changed_alerts),
        ["reference"],
        materialize(stale_keys.distinct(), "outdated"),
    )
    return (
        snapshot.write(upsert)
        .mark(FACTS_AS_OF, snapshot.version)
        .commit("refresh facts", audit=[FACT_TABLE])
    )


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count instances by year and reporter in two versions of the fact table, and compute the ``net_change``."""
    counts = count_by(
        ["alert_year", "reported_by"],
        {"instances_before": before, "instances_after": after},
    )
    return counts.withColumn(
        "net_change", F.col("instances_after") - F.col("instances_before")
    )
