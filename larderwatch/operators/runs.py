"""Collapse a time series into runs of consecutive equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.execution import materialize


def runs_of_equal_values(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time: str,
    tie_breaker: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into runs, ordered by ``time``, ``tie_breaker``.

    Each run has a 1-based ``run_no``, ``valid_from``, ``valid_to`` (the next run's start) and ``row_count``.

    A window over the key would put a hot key's whole history in one task. Instead the rows are range-partitioned
    evenly into ``num_partitions`` partitions (chosen by Spark by default), runs are found within each partition,
    and only each key's first and last run per partition are shuffled together to merge across boundaries.
    """
    series = materialize(
        df.select(key, time, tie_breaker, F.struct(*value_cols).alias("state")),
        "series",
    )
    sort_cols = [key, time, tie_breaker]
    partitioned_df = (
        series.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else series.repartitionByRange(*sort_cols)
    )
    # Range boundaries come from sampling, so materialize the result to keep it consistent across reads.
    local_runs = materialize(
        _runs_within_slices(
            partitioned_df.withColumn("slice", F.spark_partition_id()), *sort_cols
        ),
        "runs",
    )

    is_boundary = (F.col("piece_no") == 1) | F.col("valid_to").isNull()
    boundary_runs = _number_boundary_runs(local_runs.filter(is_boundary), key)
    merged_runs = boundary_runs.groupBy(key, "run_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(F.count("valid_to") == F.count("*"), F.max("valid_to")).alias(
            "valid_to"
        ),
        F.sum("row_count").alias("row_count"),
    )
    partition_offsets = boundary_runs.filter(F.col("piece_no") > 2).select(
        key, "slice", (F.col("run_no") - F.col("piece_no")).alias("runs_before")
    )
    interior_runs = (
        local_runs.filter(~is_boundary)
        .join(partition_offsets, [key, "slice"])
        .withColumn("run_no", F.col("runs_before") + F.col("piece_no"))
    )
    return merged_runs.union(interior_runs.select(*merged_runs.columns)).select(
        key,
        F.col("run_no").cast("int").alias("run_no"),
        "state.*",
        "valid_from",
        "valid_to",
        "row_count",
    )


def _runs_within_slices(
    df: DataFrame, key: str, time: str, tie_breaker: str
) -> DataFrame:
    partition_window = Window.partitionBy(key, "slice")
    ordered_window = partition_window.orderBy(time, tie_breaker)
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(ordered_window))
    return (
        df.withColumn("changed", state_changed)
        .withColumn(
            "piece_no",
            F.count_if("changed").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "slice", "piece_no", "state")
        .agg(F.min(time).alias("valid_from"), F.count("*").alias("row_count"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(partition_window.orderBy("piece_no"))
        )
    )


def _number_boundary_runs(boundary_runs: DataFrame, key: str) -> DataFrame:
    """Assign ``run_no`` to each partition's first and last run. A run that spans partitions gets a single number."""
    ordered_window = Window.partitionBy(key).orderBy("slice", "piece_no")
    is_continuation = F.col("state").eqNullSafe(F.lag("state").over(ordered_window))
    increment = (
        F.when(F.col("piece_no") > 1, F.col("piece_no") - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(ordered_window))
    return boundary_runs.withColumns(
        {"step": increment, "valid_to": valid_to}
    ).withColumn("run_no", F.sum("step").over(ordered_window))
