"""Deterministic, collision-free surrogate ids."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.execution import materialize
from larderwatch.functions.literals import collection_literal

# Ids are assigned in independent buckets: bucket k owns every id offset equal to k modulo NUM_ID_BUCKETS.
NUM_ID_BUCKETS = 1 << 16
# Duplicate rows are numbered in blocks of at most this size, which spreads a heavily duplicated row across buckets.
BLOCK_ROWS = 1 << 12
# When ids only need to be unique, the high-water mark ignores ids at or above this value to leave room for new ones.
ID_CEILING = 1 << 62
MAX_ID = (1 << 63) - 1
# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def id_high_water_mark(column: str) -> Column:
    """Return an aggregate for the largest positive id below ``ID_CEILING``, or 0 if none. New ids must exceed it."""
    return F.greatest(
        F.max(F.when(F.col(column) < ID_CEILING, F.col(column))), F.lit(0)
    )


def with_sequential_ids(df: DataFrame, column: str, first_id: int) -> DataFrame:
    """Assign consecutive ids in row order from ``first_id``. Raises ``OverflowError`` if they would exceed ``MAX_ID``.

    Rows are materialized with their partition offsets, and only the partition sizes are collected to the driver.
    """
    indexed_df = materialize(
        df.withColumn(column, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(column, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    *start_ids, end_id = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)), initial=first_id
    )
    if end_id - 1 > MAX_ID:
        raise OverflowError(
            f"there is no room for {end_id - first_id} more values of {column} from {first_id} on"
        )
    start_id = F.get(collection_literal(start_ids, "array<bigint>"), partition_id)
    return indexed_df.withColumn(
        column, start_id + F.col(column) % (1 << _ROW_OFFSET_BITS)
    )


def with_new_ids(
    df: DataFrame, column: str, first_id: Column, distinct: bool = False
) -> DataFrame:
    """Prepend a column of unique ids, each at least ``first_id``. If ``distinct`` is set, deduplicate rows first.

    Hash-based ids would collide across billions of rows, and ``monotonically_increasing_id`` depends on the
    partitioning. Instead, each row is hashed to a bucket and its sort position in that bucket determines its id.
    """
    data_cols = df.columns
    if distinct:
        blocks = df.distinct().withColumns({"_start": F.lit(0), "_size": F.lit(1)})
    else:
        block_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(BLOCK_ROWS))
        blocks = (
            df.groupBy(*data_cols)
            .agg(F.count("*").alias("_copies"))
            .withColumn("_start", F.explode(block_starts))
            .withColumn(
                "_size", F.least(F.col("_copies") - F.col("_start"), F.lit(BLOCK_ROWS))
            )
        )
    bucket_window = (
        Window.partitionBy("_lane")
        .orderBy(*data_cols, "_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn(
            "_lane", F.pmod(F.xxhash64(*data_cols, "_start"), F.lit(NUM_ID_BUCKETS))
        )
        .withColumn("_end", F.sum("_size").over(bucket_window))
        .withColumn(
            "_place",
            F.explode(F.sequence(F.col("_end") - F.col("_size"), F.col("_end") - 1)),
        )
        .select(
            (first_id + F.col("_place") * NUM_ID_BUCKETS + F.col("_lane")).alias(
                column
            ),
            *data_cols,
        )
    )
