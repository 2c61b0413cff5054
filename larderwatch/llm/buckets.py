"""Pack records into one row per range of hashed keys, since shuffle cost depends far more on row count than on bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larderwatch.llm import arrays
from larderwatch.llm.frames import map_batches

PACKED_TYPE = "bucket bigint, records binary"
# Number of records a task buffers before emitting them to Spark.
_RECORD_BATCH_SIZE = 1 << 20


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each signed 64-bit key to one of ``n_buckets`` equal-width ranges."""
    return ((keys >> 32) + (1 << 31)) * n_buckets >> 32


def sort_keys_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return signed 64-bit keys in ascending order, along with their original indices."""
    # Sorting with the indices packed into the low bits is several times faster than ``argsort`` and needs little fix-up.
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return keys[exact_order], order[exact_order]
    return keys, order


def coalesce_arrays(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about a million elements. Never yields an empty array."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _RECORD_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each contiguous segment of records into one binary value."""
    return arrays.to_binary_array(records.view(np.uint8), lengths * records.itemsize)


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_records`, returning the records and the record count of each value."""
    data, offsets = arrays.get_string_buffers(
        column if isinstance(column, pa.Array) else column.combine_chunks()
    )
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def pack_by_bucket(
    keys: np.ndarray, records: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Return one row of packed ``records`` per non-empty ``bucket``. The records must be sorted by key."""
    sizes = np.bincount(assign_buckets(keys, n_buckets))
    return pa.record_batch(
        {
            "bucket": np.flatnonzero(sizes),
            "records": pack_records(records, sizes[sizes > 0]),
        }
    )


def deal(df: DataFrame, dtype: np.dtype, n_buckets: int) -> DataFrame:
    """Bucket rows by ``key`` and pack the columns named in ``dtype`` as ``records``. A bucket may span multiple rows."""

    def to_records(batch: pa.RecordBatch) -> np.ndarray:
        return np.rec.fromarrays([column.to_numpy() for column in batch.columns], dtype)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(map(to_records, batches)):
            keys, order = sort_keys_with_indices(records["key"])
            yield pack_by_bucket(keys, records.take(order), n_buckets)

    return map_batches(df.select(*dtype.names), pack_batches, PACKED_TYPE)
