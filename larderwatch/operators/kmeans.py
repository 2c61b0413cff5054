"""Deterministic k-means over sparse profiles, iterated until cluster assignments converge."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.literals import collection_literal

Centroid = dict[str, float]

# Squared distances up to this value are rounding error from averaging identical points.
_SQUARED_DISTANCE_TOLERANCE = 1e-26

_SQUARED_DISTANCES = """
    transform(centres, centre -> aggregate(
        map_values(map_zip_with(profile, centre, (dimension, a, b) -> zeroifnull(a) - zeroifnull(b))),
        0D,
        (total, gap) -> total + gap * gap
    ))
"""


def _assign_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the ``squared_distance`` to it."""
    return (
        points.withColumn(
            "centres", collection_literal(list(centroids), "array<map<string, double>>")
        )
        .withColumn("distances", F.expr(_SQUARED_DISTANCES))
        .select(
            *points.columns,
            F.array_min("distances").alias("squared_distance"),
            (F.array_position("distances", F.array_min("distances")) - 1).alias(
                "cluster"
            ),
        )
    )


def _seed_centroids(
    points: DataFrame, centroids: list[Centroid], k: int, name: str, weight: str
) -> list[Centroid]:
    """Extend ``centroids`` up to ``k`` by repeatedly adding the point with the largest weighted squared distance."""
    while len(centroids) < k:
        distances_df = (
            _assign_clusters(points, centroids)
            if centroids
            else points.withColumn("squared_distance", F.lit(1.0))
        )
        candidates = distances_df.filter(
            F.col("squared_distance") > _SQUARED_DISTANCE_TOLERANCE
        )
        next_seed = (
            candidates.orderBy(F.desc(F.col("squared_distance") * F.col(weight)), name)
            .select("profile")
            .first()
        )
        if next_seed is None:
            break
        centroids = [*centroids, dict(sorted(next_seed.profile.items()))]
    return centroids


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    """Return the mean profile of each non-empty cluster. Decimal sums make the result independent of row order."""
    # An extra entry with a null key counts the cluster's points in the same aggregation.
    count_entry = F.struct(
        F.lit(None).cast("string").alias("key"), F.lit(1.0).alias("value")
    )
    entries = assignments.select(
        "cluster", F.inline(F.array_append(F.map_entries("profile"), count_entry))
    )
    totals = entries.groupBy("cluster", "key").agg(
        F.sum(F.col("value").cast("decimal(28, 18)"))
    )
    sums = defaultdict(dict)
    for cluster, key, total in totals.collect():
        sums[cluster][key] = total
    centroids = []
    for cluster in sorted(sums):
        cluster_size = sums[cluster].pop(None)
        centroids.append(
            {
                key: float(total / cluster_size)
                for key, total in sorted(sums[cluster].items())
            }
        )
    return centroids


def k_means(points: DataFrame, k: int, name: str, weight: str) -> DataFrame:
    """Group points into ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points.

    ``points`` should be materialized and have a ``profile`` map from dimension to value, a unique ``name`` and
    a ``weight`` used only for centroid seeding. Adds ``cluster`` and the ``distance`` to its centroid. Unlike
    Spark ML's k-means, this reseeds empty clusters, stops only at an exact fixed point, and is independent of
    partitioning. Only the centroids are collected to the driver.
    """
    centroids = _seed_centroids(points, [], k, name, weight)
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        centroids = _seed_centroids(
            points,
            _compute_centroids(_assign_clusters(points, centroids)),
            len(centroids),
            name,
            weight,
        )
    return (
        _assign_clusters(points, centroids)
        .withColumn("distance", F.sqrt("squared_distance"))
        .drop("squared_distance")
    )
