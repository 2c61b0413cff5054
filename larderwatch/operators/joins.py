"""Joins for skewed keys and for inputs of very different sizes.

No operator forces a broadcast. Each one checks whether an input is within Spark's auto-broadcast threshold
and falls back to another strategy if it isn't.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from larderwatch.functions.literals import collection_literal

# Maximum number of hot keys to salt. Any other key has under 1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 100
# Lower bound on the target rows per salt bucket, which is otherwise a quarter of an average shuffle partition.
MIN_SLICE_ROWS = 128
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_TRACKED_KEYS = 1024


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_salt_buckets(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs, in one pass that shuffles only sketches."""
    spark = rows.sparkSession
    hashes = rows.select(F.xxhash64(*key).alias("hash")).coalesce(
        spark.sparkContext.defaultParallelism
    )
    most_frequent = F.call_function(
        "approx_top_k", F.col("hash"), F.lit(MAX_HOT_KEYS), F.lit(_MAX_TRACKED_KEYS)
    )
    total_rows, key_counts = hashes.agg(F.count("*"), most_frequent).first()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        total_rows / (num_partitions * _SALT_BUCKETS_PER_PARTITION), MIN_SLICE_ROWS
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in key_counts
        if count > bucket_size
    }


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries: the row hash, plus the partition ID to spread duplicates."""
    escaped_names = [
        field.name.replace("`", "``")
        for field in rows.schema
        if _is_hashable(field.dataType)
    ]
    return (
        F.hash(*(f"`{name}`" for name in escaped_names)).cast("bigint")
        + F.spark_partition_id()
    )


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def skew_safe_join(
    rows: DataFrame,
    *right_dfs: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each of ``right_dfs`` in turn, salting hot keys. The result matches that of regular joins.

    If every right side is small enough to broadcast, ``rows`` isn't shuffled and no salting is needed. Otherwise
    each hot key's rows are spread over salt buckets, and only that key's right-side rows are replicated per bucket.
    Unlike adaptive query execution, this also handles skew caused by join fan-out, and joins whose output
    partitioning is reused by the next step.

    Args:
        rows: the left side, which may be skewed.
        right_dfs: the right sides, whose join key types must match those of ``rows``.
        on: the join key columns.
        how: "inner", "left", "left_semi" or "left_anti".
        sized_by: a DataFrame to scan for hot keys if ``rows`` is expensive to compute, such as its source table.
    """
    join_keys = list(on)
    salt_col = _unique_column_name("_slice", rows, *right_dfs)
    bucket_counts = (
        {}
        if all(map(_fits_broadcast, right_dfs))
        else _estimate_salt_buckets(rows if sized_by is None else sized_by, join_keys)
    )
    if bucket_counts:
        buckets_by_hash = F.map_from_arrays(
            collection_literal(list(bucket_counts), "array<bigint>"),
            collection_literal(list(bucket_counts.values()), "array<bigint>"),
        )
        num_buckets = F.try_element_at(buckets_by_hash, F.xxhash64(*join_keys))
        row_salt = F.when(
            num_buckets.isNotNull(), F.pmod(_salt(rows), num_buckets)
        ).otherwise(0)
        exploded_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(num_buckets - 1)))
        rows = rows.withColumn(salt_col, row_salt)
        right_dfs = [
            right_df.withColumn(salt_col, exploded_salts) for right_df in right_dfs
        ]
        join_keys.append(salt_col)
    for right_df in right_dfs:
        rows = rows.join(right_df, join_keys, how)
    return rows.drop(salt_col)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows of ``table`` whose key is in ``keys_df``.

    This avoids shuffling a large table for a small update. If the key set is small relative to the table and can
    be broadcast, a semi join drops non-matching rows during the scan. Otherwise the filter would itself need the
    shuffle it is meant to avoid, so the table is returned unchanged.
    """
    keys = keys_df.select(key)
    if _fits_broadcast(keys) and 4 * _estimated_bytes(keys) <= _estimated_bytes(
        table.select(key)
    ):
        return table.join(keys, key, "left_semi").select(*table.columns)
    return table
