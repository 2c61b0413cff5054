"""Weighted histograms with round-number bin widths."""

from __future__ import annotations

import itertools
import sys
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.literals import collection_literal


def bin_edges(min_value: float, max_value: float, max_bins: int) -> list[float]:
    """Return edges at multiples of the smallest width (1, 2, 5, 10, 20, ...) that fits the range in ``max_bins``."""
    if max_bins < 2:
        raise ValueError("values on both sides of zero need at least two bins")
    for width in (
        step * 10**power for power in itertools.count() for step in (1, 2, 5)
    ):
        first_bin, last_bin = Fraction(min_value) // width, Fraction(max_value) // width
        if last_bin - first_bin < max_bins:
            break
    max_float = sys.float_info.max
    return [
        float(min(max(index * width, -max_float), max_float))
        for index in range(first_bin, last_bin + 2)
    ]


def weighted_histogram(
    df: DataFrame, value_col: str, weight_col: str, max_bins: int = 30
) -> DataFrame:
    """Return ``bin_start``, ``bin_end`` (exclusive) and the sum of ``weight_col`` per bin, including empty bins.

    Rows with a null value or weight are dropped. ``df`` is read twice, first to find the value range.
    """
    valid_df = df.dropna(subset=[value_col, weight_col])
    min_value, max_value = valid_df.agg(F.min(value_col), F.max(value_col)).first()
    bounds = [] if min_value is None else bin_edges(min_value, max_value, max_bins)
    edges = collection_literal(bounds, "array<double>")
    # Compare against the edges, because dividing by the width could round a value into the next bin.
    bin_no = (
        F.least(
            F.size(F.filter(edges, lambda edge: edge <= F.col(value_col))),
            F.lit(len(bounds) - 1),
        )
        - 1
    )
    all_bins = df.sparkSession.range(max(len(bounds) - 1, 0), numPartitions=1).select(
        "id", F.lit(0)
    )
    binned = valid_df.select(bin_no.alias("bin_no"), weight_col)
    sums = (
        binned.union(all_bins)
        .groupBy("bin_no")
        .agg(F.sum(weight_col).alias(weight_col))
    )
    index = F.col("bin_no").cast("int")
    return sums.select(
        F.get(edges, index).alias("bin_start"),
        F.get(edges, index + 1).alias("bin_end"),
        weight_col,
    )
