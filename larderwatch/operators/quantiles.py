"""Exact quantiles and box plot statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

Method = Literal["linear", "hazen"]

# Values within about 0.1% of each other share a bucket; 1.5 million buckets cover all doubles.
_BUCKETS_PER_LOG_UNIT = 1024


def quantile_rank(
    count: Column, probability: float, method: Method = "linear"
) -> Column:
    """Return the 1-based, possibly fractional rank of a quantile among ``count`` sorted values."""
    if method == "linear":
        return 1 + (count - 1) * probability
    if method == "hazen":
        return F.least(F.greatest(count * probability + 0.5, F.lit(1.0)), count)
    raise ValueError(f"method must be 'linear' or 'hazen', not {method!r}")


def _interpolate_at_rank(
    target_rank: Column,
    value: Column,
    first_rank: Column,
    last_rank: Column,
    window: WindowSpec | None = None,
) -> Column:
    """Build an aggregate that interpolates at ``target_rank``. Each ``value`` spans ``first_rank`` to ``last_rank``."""
    lower, upper = (
        F.max(F.when(rank.between(first_rank, last_rank), value))
        for rank in (F.floor(target_rank), F.ceil(target_rank))
    )
    fraction = F.max(target_rank - F.floor(target_rank))
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
        fraction = fraction.over(window)
    return F.when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))


def exact_quantiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column per name, for each key with non-null values.

    Spark's ``percentile`` holds all of a group's distinct values in one buffer. This instead builds a fine-grained
    histogram, uses its cumulative counts to find the buckets containing the target ranks, and sorts only those.
    ``df`` is read twice.
    """
    value = F.col(value_col)
    total_count = F.col("_total")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.filter(value.isNotNull()).select(
        F.struct(*key_cols, F.lit(0)).alias("_key"), bucket.alias("_band"), value_col
    )
    target_ranks = {
        name: quantile_rank(total_count, probability)
        for name, probability in probabilities.items()
    }

    key_window = Window.partitionBy("_key")
    histogram = (
        bucketed_df.groupBy("_key", "_band")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
    )
    rank_offset = F.col("_before")
    cumulative_count = F.col("_before") + F.col("_size")
    target_buckets = histogram.filter(
        reduce(
            or_,
            [
                (F.ceil(rank) > rank_offset) & (F.floor(rank) <= cumulative_count)
                for rank in target_ranks.values()
            ],
        )
    )

    ranked_df = (
        bucketed_df.groupBy("_key", "_band", value_col)
        .agg(F.count("*").alias("_copies"))
        .join(target_buckets, ["_key", "_band"])
        .withColumn(
            "_last",
            rank_offset
            + F.sum("_copies").over(
                Window.partitionBy("_key", "_band").orderBy(value_col)
            ),
        )
    )
    first_rank = F.col("_last") - F.col("_copies") + 1
    last_rank = F.col("_last")
    quantiles = ranked_df.groupBy("_key").agg(
        *(
            _interpolate_at_rank(rank, value, first_rank, last_rank).alias(name)
            for name, rank in target_ranks.items()
        )
    )
    return quantiles.select(
        *(F.col("_key")[name].alias(name) for name in key_cols), *probabilities
    )


def box_summary(
    totals: DataFrame,
    key_col: str,
    label_col: str,
    value_col: str,
    method: Method = "hazen",
) -> DataFrame:
    """Compute box plot statistics per key: ``size``, min, max, quartiles, whiskers and the labels of ``outliers``.

    ``totals`` has one aggregated row per plotted label. Outlier fences are 1.5 * IQR below Q1 and above Q3.
    """
    key_window = Window.partitionBy(key_col)
    value = F.col(value_col)
    rank = F.col("rank")
    ranked_df = totals.withColumns(
        {
            "rank": F.row_number().over(key_window.orderBy(value_col)),
            "size": F.count("*").over(key_window),
        }
    )
    quartiles = {
        name: _interpolate_at_rank(
            quantile_rank(F.col("size"), probability, method),
            value,
            rank,
            rank,
            key_window,
        )
        for name, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items()
    }
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        ranked_df.withColumns(quartiles)
        .groupBy(key_col)
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("minimum"),
            *(F.max(name).alias(name) for name in quartiles),
            F.max(value).alias("maximum"),
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            F.sort_array(F.collect_list(F.when(~is_inlier, F.col(label_col)))).alias(
                "outliers"
            ),
        )
    )
