"""Approximate distinct alert counts for any combination of countries and hazard categories.

An alert can belong to many groups, so per-group counts are not additive. HyperLogLog sketches can be merged instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.operators.joins import skew_safe_join

SKETCH_TABLE = "alert_sketches"
# A sketch has 2**13 registers: at most 8 KB, for a standard error of about 1.2%.
SKETCH_LG_CONFIG_K = 13


def build_alert_sketches(countries: DataFrame, hazards: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of alert references for each country (in any role) and hazard category."""
    alert_countries = countries.select("reference", "country").dropna().distinct()
    alert_categories = (
        hazards.select("reference", "hazard_category").dropna().distinct()
    )
    # Hash the reference because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("reference"), SKETCH_LG_CONFIG_K)
    joined = skew_safe_join(
        alert_countries, alert_categories, on=["reference"], sized_by=countries
    )
    return joined.groupBy("country", "hazard_category").agg(sketch.alias("sketch"))


def _approx_alert_count() -> Column:
    merged = F.hll_union_agg("sketch")
    # Union the sketch with itself, because its estimate depends on input order until it has been merged.
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("approx_alerts")


def estimate_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_alerts`` over the cube of country and hazard category. A null dimension means "all"."""
    return sketches.cube("country", "hazard_category").agg(_approx_alert_count())


def estimate_selection(
    sketches: DataFrame,
    countries: Sequence[str] | None = None,
    hazard_categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row with ``approx_alerts`` across the given countries and categories. None disables that filter."""
    for column, values in (
        ("country", countries),
        ("hazard_category", hazard_categories),
    ):
        if values is not None:
            sketches = sketches.filter(F.col(column).isin(*values))
    return sketches.agg(_approx_alert_count())
