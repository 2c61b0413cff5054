"""Denormalize each alert into one nested record for export to downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.schemas import DISTRIBUTION, ORIGIN, Alerts


def build_dossiers(alerts: Alerts) -> DataFrame:
    """Return each notification with sorted arrays of its distinct ``origins``, ``destinations`` and ``hazards``.

    Map-side aggregation deduplicates the values, so duplicate rows for a hot key are never shuffled.
    """

    def collect_sorted_set(value: Column) -> Column:
        return F.sort_array(F.collect_set(value))

    roles = {"origins": ORIGIN, "destinations": DISTRIBUTION}
    countries_by_alert = alerts.countries.groupBy("reference").agg(
        *(
            collect_sorted_set(
                F.when(F.col("flag_type") == role, F.col("country"))
            ).alias(name)
            for name, role in roles.items()
        )
    )
    hazard_struct = F.struct(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("hazard_category", "substance")
        )
    )
    hazards_by_alert = alerts.hazards.groupBy("reference").agg(
        collect_sorted_set(hazard_struct).alias("hazards")
    )
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in (*roles, "hazards")
    ]
    return (
        alerts.notifications.join(countries_by_alert, "reference", "left")
        .join(hazards_by_alert, "reference", "left")
        .select("reference", "notification_date", "subject", "product", *array_cols)
    )
