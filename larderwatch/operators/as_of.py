"""A forward as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE_SECONDS = 3600


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, event_time_col: str
) -> DataFrame:
    """Add ``event_time_col``: the time of the first event with the same key at or after each row's ``time_col``.

    Rows and events are unioned and sorted within hourly buckets instead of being joined pairwise. Events in later
    hours are looked up from one aggregated row per hour, so a hot key's rows and events are spread across tasks.
    """
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        events.select(
            key,
            event_time_col,
            F.col(event_time_col).alias(time_col),
            F.lit(False).alias("_is_row"),
        ),
        allowMissingColumns=True,
    )
    combined = combined.withColumn(
        "_hour", F.floor(F.unix_seconds(time_col) / _SLICE_SECONDS)
    )

    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = combined.groupBy(key, "_hour").agg(
        F.min(event_time_col).alias("_first")
    )
    hourly_df = hourly_df.select(
        key, "_hour", F.min("_first").over(later_hours_window).alias("_afterwards")
    )

    hour_window = (
        Window.partitionBy(key, "_hour")
        .orderBy(F.desc(time_col))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(event_time_col, F.min(event_time_col).over(hour_window))
        .filter("_is_row")
        .join(hourly_df, [key, "_hour"], "left")
        .select(
            *df.columns, F.coalesce(event_time_col, "_afterwards").alias(event_time_col)
        )
    )
