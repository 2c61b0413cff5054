"""K-means clustering of origin countries by their distribution of hazard categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.analysis.findings import origin_findings
from larderwatch.execution import materialize
from larderwatch.operators.kmeans import k_means


def build_hazard_profiles(
    countries: DataFrame, hazards: DataFrame, min_findings: int
) -> DataFrame:
    """Return ``findings``, ``top_hazard`` and category shares per origin ``country`` with at least ``min_findings``."""
    counts = (
        origin_findings(countries, hazards, "hazard_category")
        .groupBy("origin", "hazard_category")
        .count()
    )
    totals = counts.groupBy(F.col("origin").alias("country")).agg(
        F.sum("count").alias("findings"),
        F.min(F.struct(-F.col("count"), "hazard_category"))["hazard_category"].alias(
            "top_hazard"
        ),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("hazard_category", "count")))
        ).alias("profile"),
    )
    shares = F.transform_values("profile", lambda _, count: count / F.col("findings"))
    return totals.filter(F.col("findings") >= min_findings).withColumn(
        "profile", shares
    )


def cluster_countries(
    countries: DataFrame, hazards: DataFrame, n_clusters: int = 5, min_findings: int = 5
) -> DataFrame:
    """Return each profiled country's ``cluster_no`` and ``distance`` to the cluster centroid.

    Clusters are numbered from 1, ordered by their alphabetically first country.
    """
    profiles = materialize(
        build_hazard_profiles(countries, hazards, min_findings), "profiles"
    )
    assignments = k_means(profiles, n_clusters, name="country", weight="findings")
    first_countries = assignments.groupBy("cluster").agg(
        F.min("country").alias("first")
    )
    cluster_order = first_countries.agg(
        F.sort_array(F.collect_list(F.struct("first", "cluster")))["cluster"]
    ).scalar()
    cluster_no = F.array_position(cluster_order, F.col("cluster")).cast("int")
    return assignments.select(
        "country", "findings", "top_hazard", cluster_no.alias("cluster_no"), "distance"
    )
