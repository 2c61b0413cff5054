"""A Bloom filter over a table's hashed keys, used to drop most non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import buckets
from larderwatch.llm.frames import map_batches

_KEYS_PER_BLOCK = 4
_KEYS_PER_SLICE = 1 << 16
# Caps the filter at 128 MB. Over capacity, the false positive rate rises, but there are still no false negatives.
_MAX_BLOCKS = 1 << 24
_KEY_DTYPE = np.dtype([("key", "<i8")])
_SLICES_TYPE = "first bigint, cells binary"
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
)


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return _TWO_BIT_MASKS.take(keys & 0xFFF) | _TWO_BIT_MASKS.take((keys >> 12) & 0xFFF)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. ``cells`` holds one 64-bit block per key range, in which each key sets up to four bits."""

    cells: np.ndarray

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        masks = _bit_masks(keys)
        return (
            self.cells.take(buckets.assign_buckets(keys, len(self.cells))) & masks
            == masks
        )


def _n_blocks(n_keys: int) -> int:
    return min(n_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)


def _slice(
    records: pa.Array | pa.ChunkedArray, dtype: np.dtype, n_blocks: int
) -> pa.RecordBatch:
    """Build the filter slice covering the keys of packed records: its start index (``first``) and blocks (``cells``)."""
    keys = buckets.unpack_records(records, dtype)[0]["key"]
    block_indices = buckets.assign_buckets(keys, n_blocks)
    start = block_indices.min()
    blocks = np.zeros(np.ptp(block_indices) + 1, np.uint64)
    np.bitwise_or.at(blocks, block_indices - start, _bit_masks(keys))
    return pa.record_batch({"first": [start], "cells": [blocks.tobytes()]})


def _collect_filter(slices_df: DataFrame, n_blocks: int) -> BloomFilter:
    """Merge the slices that executors build per key range into one filter. Only the slices reach the driver."""
    blocks = np.zeros(n_blocks, np.uint64)
    for start, slice_bytes in slices_df.collect():
        slice_blocks = np.frombuffer(slice_bytes, np.uint64)
        blocks[start : start + len(slice_blocks)] |= slice_blocks
    return BloomFilter(blocks)


def build_bloom_filter(df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a materialized table's ``key`` column, a 64-bit hash."""
    n_keys = df.count()
    n_blocks = _n_blocks(n_keys)

    def build_slice(bucket: pa.Table) -> pa.Table:
        return pa.table(_slice(bucket["records"], _KEY_DTYPE, n_blocks))

    grouped = buckets.deal(df, _KEY_DTYPE, n_keys // _KEYS_PER_SLICE + 1).groupBy(
        "bucket"
    )
    return _collect_filter(grouped.applyInArrow(build_slice, _SLICES_TYPE), n_blocks)


def build_bloom_filter_from_packed(
    packed_df: DataFrame, dtype: np.dtype
) -> BloomFilter:
    """Build a Bloom filter from a materialized table with one row of packed ``records`` per key range."""
    (n_bytes,) = packed_df.agg(F.zeroifnull(F.sum(F.length("records")))).first()
    n_blocks = _n_blocks(n_bytes // dtype.itemsize)

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _slice(batch[0][i : i + 1], dtype, n_blocks)
            for batch in batches
            for i in range(len(batch))
        )

    return _collect_filter(
        map_batches(packed_df.select("records"), build_slices, _SLICES_TYPE), n_blocks
    )
