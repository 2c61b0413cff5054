"""Top-row selection and row counts per group, designed to handle very large groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    return reduce(DataFrame.union, dfs)


def top_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles only one candidate row for a hot key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    top_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("best")
    )
    return top_df.select(*key_cols, "best.*").select(*df.columns)


def count_by(key_cols: Sequence[str], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per key found in any of ``tables``, with one count column per table. Uses one shuffle and no join."""
    tagged_dfs = [
        df.select(*key_cols, F.expr(f"{index} AS frame_no"))
        for index, df in enumerate(tables.values())
    ]
    counts = [
        F.expr(f"count_if(frame_no = {index})").alias(name)
        for index, name in enumerate(tables)
    ]
    return union_all(tagged_dfs).groupBy(*key_cols).agg(*counts)
