"""Hazard findings by country of origin. Child rows are deduplicated before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.functions.text import is_non_empty
from larderwatch.operators.joins import skew_safe_join
from larderwatch.schemas import ORIGIN, Alerts


def countries_by_role(
    countries: DataFrame, flag_type: int, output_col: str
) -> DataFrame:
    """Return each reference's distinct, non-empty countries with the given role, aliased as ``output_col``."""
    filtered = countries.filter(
        (F.col("flag_type") == flag_type) & is_non_empty("country")
    )
    return filtered.select("reference", F.col("country").alias(output_col)).distinct()


def distinct_hazard_values(hazards: DataFrame, hazard_col: str) -> DataFrame:
    """Return the distinct, non-empty values of ``hazard_col`` for each reference."""
    return (
        hazards.filter(is_non_empty(hazard_col))
        .select("reference", hazard_col)
        .distinct()
    )


def origin_findings(
    countries: DataFrame, hazards: DataFrame, hazard_col: str, *lookups: DataFrame
) -> DataFrame:
    """Return the distinct combinations of ``reference``, ``origin`` and ``hazard_col``.

    Each of ``lookups`` must have at most one row per reference. They are inner-joined, dropping unmatched references.
    """
    origins = countries_by_role(countries, ORIGIN, "origin")
    return skew_safe_join(
        distinct_hazard_values(hazards, hazard_col),
        origins,
        *lookups,
        on=["reference"],
        sized_by=hazards,
    )


def frequent_findings(alerts: Alerts, support_denominator: int = 5000) -> DataFrame:
    """Return (origin, product, substance) combinations that make up at least ``1 / support_denominator`` of findings.

    The counts are exact. Building the findings already shuffles more rows than counting them does, so a
    sketch would add error without reducing cost.
    """
    products = alerts.notifications.filter(is_non_empty("product")).select(
        "reference", "product"
    )
    findings = origin_findings(alerts.countries, alerts.hazards, "substance", products)
    counts = findings.groupBy("origin", "product", "substance").agg(
        F.count("*").alias("findings")
    )
    counts = materialize(counts, "findings")
    with_total = counts.withColumn(
        "total_findings", counts.agg(F.sum("findings")).scalar()
    )
    return with_total.filter(
        F.col("findings") * support_denominator >= F.col("total_findings")
    )
