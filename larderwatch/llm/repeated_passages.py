"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

No global suffix array is built. Suffixes that start with the same ``min_bytes`` bytes share a minimizer
key (see :mod:`previous_factors`), so they are partitioned by key and sorted within each bucket:

1. One scan lists the locations of all pieces, without their bytes. A key that occurs once can't contain a duplicate.
2. The remaining pieces are shuffled to their buckets with their bytes. Suffixes are sorted there, and one whose LPF
   reaches ``min_bytes`` is a duplicate. The actual bytes are compared, so hash collisions don't affect the result.
3. A skewed key with too much text for one bucket is salted across several. First occurrences within each bucket
   are split into smaller pieces, keyed on longer k-mers, and go through steps 1 and 2 again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import arrays, frames
from larderwatch.llm.frames import (
    DOC_KEY_COLUMNS,
    checkpoint,
    map_batches,
    text_batch_slices,
)
from larderwatch.llm.previous_factors import (
    Pieces,
    split_into_pieces,
    longest_previous_factors,
    sort_suffixes,
)
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join

_PIECE_LOCATION_SCHEMA = (
    "doc bigint, variant bigint, start bigint, size bigint, key bigint, loops boolean"
)
_BUCKETED_PIECE_SCHEMA = "doc bigint, variant bigint, start bigint, size bigint, bucket bigint, crowded boolean, bytes binary"
_DEDUP_RESULT_SCHEMA = "n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"


def _extract_byte_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    text_list = texts.to_pylist()
    ranges = zip(rows.tolist(), starts.tolist(), (starts + sizes).tolist())
    return pa.array(
        [text_list[row][start:end] for row, start, end in ranges], pa.binary()
    )


def _batch_with_doc_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}, **columns}
    )


def _build_removal_spans(
    pieces: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Build the spans to remove, using the piece schema with null ``key``, ``loops`` and ``bytes``."""
    null_column_types = {"key": pa.int64(), "loops": pa.bool_(), "bytes": pa.binary()}
    nulls = {
        name: pa.nulls(len(rows), dtype) for name, dtype in null_column_types.items()
    }
    return _batch_with_doc_keys(
        pieces,
        rows,
        start=pieces["start"].to_numpy()[rows] + offsets,
        size=sizes,
        **nulls,
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup pieces already sorted by bucket into batches of about ``target_bytes``, without splitting a bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.unique(batch["bucket"].to_numpy(), return_index=True)[1], len(batch)
        )
        *complete, last = arrays.batch_slices(
            arrays.segment_sums(batch["size"].to_numpy(), np.diff(bounds)), target_bytes
        )
        yield from (
            batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]]
            for bucket_slice in complete
        )
        pending = [batch[bounds[last.start] :]]
    yield from pending


@dataclass(frozen=True)
class _SearchPass:
    """One pass of the duplicate search, keyed by the minimizer of each window's ``reach`` k-mers."""

    min_bytes: int
    keep_first: bool
    bucket_bytes: int
    reach: int

    def finer(self) -> _SearchPass:
        return replace(self, reach=max(self.reach // 16, 1))

    def list_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split full texts into pieces and yield their locations."""
        for batch in batches:
            for row_slice in text_batch_slices(batch["bytes"]):
                row, start, size, key, may_repeat = split_into_pieces(
                    batch["bytes"][row_slice], self.min_bytes, self.reach
                )
                yield _batch_with_doc_keys(
                    batch[row_slice],
                    row,
                    start=start,
                    size=size,
                    key=key,
                    loops=may_repeat,
                )

    def deal(self, pieces: DataFrame) -> DataFrame:
        """Assign a ``bucket`` to pieces that may contain a duplicate. ``crowded`` flags keys salted across buckets."""
        occurrences = F.sum(1 + F.col("loops").cast("int")).alias("uses")
        n_buckets = F.ceil(F.sum("size") / self.bucket_bytes).alias("n_buckets")
        shared_keys = (
            pieces.groupBy("key")
            .agg(occurrences, n_buckets)
            .filter(F.col("uses") > 1)
            .drop("uses")
        )
        candidates = skew_safe_join(
            pieces, checkpoint(shared_keys, "shared-keys"), on=["key"]
        )
        bucket = F.xxhash64(
            "key", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_buckets")
        )
        candidates = candidates.withColumns(
            {"bucket": bucket, "crowded": F.col("n_buckets") > 1}
        )
        return candidates.drop("key", "loops", "n_buckets")

    def settle(self, bucketed_pieces: DataFrame) -> DataFrame:
        """Find duplicates per bucket. Return the spans to remove (null ``key``) and the pieces for the next pass."""

        def process_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pieces in _rebatch_by_bucket(batches, self.bucket_bytes):
                yield pa.concat_batches(list(self._settle(pieces)))

        key_cols = ["bucket", *DOC_KEY_COLUMNS, "start"]
        sorted_pieces = (
            bucketed_pieces.repartition("bucket")
            .dropDuplicates(key_cols)
            .sortWithinPartitions(*key_cols)
        )
        return checkpoint(
            map_batches(
                sorted_pieces,
                process_buckets,
                f"{_PIECE_LOCATION_SCHEMA}, bytes binary",
            ),
            "repeats",
        )

    def _settle(self, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        # Identical pieces have identical suffixes, so only the first occurrence needs to be in the suffix array.
        content_ids = pieces["bytes"].dictionary_encode().indices.to_numpy()
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicate_rows = np.flatnonzero(
            first_rows[content_ids] != np.arange(len(pieces))
        )
        yield _build_removal_spans(
            pieces, duplicate_rows, 0, pieces["size"].to_numpy()[duplicate_rows]
        )

        pieces = pieces.take(first_rows)
        data, offsets = arrays.get_string_buffers(pieces["bytes"])
        n_windows = np.diff(offsets) - self.min_bytes + 1
        starts = arrays.concat_ranges(offsets[:-1], n_windows)
        lpf, sources = longest_previous_factors(
            *sort_suffixes(data, starts, self.min_bytes), self.min_bytes
        )
        is_duplicate = lpf >= self.min_bytes

        removal_mask = np.zeros(len(data), bool)
        removal_mask[starts[is_duplicate]] = True
        if pieces["crowded"].true_count:
            yield self._unsettled(pieces, offsets, removal_mask)
        if not self.keep_first:
            removal_mask[starts[sources[is_duplicate]]] = True
            removal_mask[starts[np.repeat(counts > 1, n_windows)]] = True
        begin, end = (
            np.flatnonzero(np.diff(removal_mask, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, begin, "right") - 1
        yield _build_removal_spans(
            pieces, rows, begin - offsets[rows], end - begin + self.min_bytes - 1
        )

    def _unsettled(
        self, pieces: pa.RecordBatch, offsets: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Re-split the pieces of salted keys, keeping those with a window that may occur earlier in another bucket."""
        salted_rows = np.flatnonzero(pieces["crowded"].to_numpy(zero_copy_only=False))
        refined = split_into_pieces(
            pieces["bytes"].take(salted_rows), self.min_bytes, self.finer().reach
        )
        refined = refined._replace(row=salted_rows[refined.row])
        n_windows = refined.size - self.min_bytes + 1
        n_duplicates = arrays.segment_sums(
            is_duplicate[
                arrays.concat_ranges(offsets[refined.row] + refined.start, n_windows)
            ],
            n_windows,
        )
        row, offset, size, key, may_repeat = Pieces(
            *(column[n_duplicates < n_windows] for column in refined)
        )
        start = pieces["start"].to_numpy()[row] + offset
        content = _extract_byte_ranges(pieces["bytes"], row, offset, size)
        return _batch_with_doc_keys(
            pieces,
            row,
            start=start,
            size=size,
            key=key,
            loops=may_repeat,
            bytes=content,
        )


def _with_piece_bytes(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each bucketed piece's bytes from its text. Each text is joined once, regardless of its piece count."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in text_batch_slices(batch["bytes"])
            ):
                rows = arrays.lengths_to_segment_ids(
                    chunk["places"].value_lengths().to_numpy()
                )
                start, size, bucket, is_salted = chunk["places"].flatten().flatten()
                content = _extract_byte_ranges(
                    chunk["bytes"], rows, start.to_numpy(), size.to_numpy()
                )
                yield _batch_with_doc_keys(
                    chunk,
                    rows,
                    start=start,
                    size=size,
                    bucket=bucket,
                    crowded=is_salted,
                    bytes=content,
                )

    locations_agg = F.collect_set(F.struct("start", "size", "bucket", "crowded")).alias(
        "places"
    )
    return map_batches(
        texts.join(
            locations.groupBy(*DOC_KEY_COLUMNS).agg(locations_agg),
            list(DOC_KEY_COLUMNS),
        ),
        extract_pieces,
        _BUCKETED_PIECE_SCHEMA,
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_bytes: int = 1 << 18,
) -> DataFrame:
    """Return byte spans (``start``, ``size``) by document key that cover all repeated passages. Spans may overlap.

    ``bucket_bytes`` is a soft limit on how much text a task sorts at once, and has no effect on the result.
    """
    if not 2 <= min_bytes <= bucket_bytes // 4:
        raise ValueError(
            "min_bytes must be at least 2 and at most a quarter of bucket_bytes"
        )
    search = _SearchPass(
        min_bytes,
        keep_first,
        bucket_bytes,
        reach=1 << ((2 * min_bytes // 3).bit_length() - 1),
    )
    texts = docs.select(
        *frames.doc_key_columns(), frames.text_or_empty().cast("binary").alias("bytes")
    )
    locations = checkpoint(
        map_batches(texts, search.list_places, _PIECE_LOCATION_SCHEMA), "places"
    )
    pass_results = [
        search.settle(
            _with_piece_bytes(
                checkpoint(search.deal(locations), "shared-places"), texts
            )
        )
    ]
    while not (
        unresolved := pass_results[-1].filter(F.col("key").isNotNull())
    ).isEmpty():
        search = search.finer()
        pass_results.append(search.settle(search.deal(unresolved)))
    return (
        union_all(pass_results)
        .filter(F.col("key").isNull())
        .select(*DOC_KEY_COLUMNS, "start", "size")
    )


def _remove_spans(rows: pa.StructArray) -> Iterator[pa.Array]:
    """Merge overlapping spans and remove them from their texts."""
    for row_slice in text_batch_slices(rows.field("bytes")):
        texts, spans = rows[row_slice].flatten()
        data, offsets = arrays.get_string_buffers(texts)
        row = arrays.lengths_to_segment_ids(
            spans.value_lengths().fill_null(0).to_numpy()
        )
        start, size = (field.to_numpy() for field in spans.flatten().flatten())
        # Spans are already sorted. A one-position gap after each text prevents merging across texts.
        shift = offsets[row] + row
        max_end = np.maximum.accumulate(start + size + shift)
        is_new_span = start + shift > np.append(-1, max_end)[:-1]
        row = row[is_new_span]
        start = start[is_new_span]
        end = (max_end - shift)[np.roll(is_new_span, -1)]

        n_spans = np.bincount(row, minlength=len(texts))
        kept_bytes = np.delete(
            data, arrays.concat_ranges(offsets[row] + start, end - start)
        )
        yield arrays.to_struct_array(
            n_bytes=np.diff(offsets),
            removed_spans=arrays.to_list_array(
                arrays.to_struct_array(start=start, end=end), n_spans
            ),
            kept_bytes=arrays.to_binary_array(
                kept_bytes, np.diff(offsets) - arrays.segment_sums(end - start, n_spans)
            ),
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at an earlier position in the corpus.

    Positions are ordered by ``doc_id``, then by offset. If ``keep_first`` is false, the first occurrence is removed
    too. Substrings never cross document boundaries, and are matched against the original input.

    Adds ``n_bytes``, the merged ``removed_spans`` (``start``, exclusive ``end``), ``n_removed``, ``kept_bytes``
    and its decoded form ``kept_text``, with partial characters replaced by U+FFFD. Nothing is removed from null, empty
    or short texts. Rows with the same id and text count as one document and get the same result. Null ids sort
    first, and different texts with the same id are ordered by their hash.
    """
    spans = find_repeated_spans(docs, min_bytes, keep_first, bucket_bytes)
    spans_agg = F.sort_array(F.collect_list(F.struct("start", "size"))).alias(
        "removed_spans"
    )
    docs = frames.join_on_doc_key(
        docs, spans.groupBy(*DOC_KEY_COLUMNS).agg(spans_agg), "removed_spans"
    )
    inputs = F.struct(
        frames.text_or_empty().cast("binary").alias("bytes"), "removed_spans"
    )
    return frames.with_struct_fields(
        docs, frames.map_column(inputs, _remove_spans, _DEDUP_RESULT_SCHEMA)
    ).withColumns(
        {
            "n_removed": F.col("n_bytes") - F.octet_length("kept_bytes"),
            "kept_text": F.make_valid_utf8(F.col("kept_bytes").cast("string")),
        }
    )
