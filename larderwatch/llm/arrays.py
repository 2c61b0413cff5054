"""NumPy utilities that represent a batch of texts as flat arrays of bytes, word hashes or normalized code points."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and segment lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets into it. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text. Texts must be non-null."""
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64_view(np.pad(data, (0, 7)))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        return mix64(
            mix64(blocks[positions] << excess_bits) + bytes_left.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    consumed = 8 * concat_ranges(1, n_tail_blocks)
    hashes[long_words] += segment_sums(
        hash_blocks(starts[word_idx] + consumed, lengths[word_idx] - consumed),
        n_tail_blocks,
    )
    hashes[long_words] = mix64(hashes[long_words])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_windows(
    symbols: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each sliding window within a segment, and the window count of each segment."""
    n_windows = max(len(symbols) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size, np.uint64)
    for shift in range(window_size):
        hashes += symbols[shift : shift + n_windows]
        hashes *= GOLDEN_GAMMA
    counts = np.maximum(lengths - window_size + 1, 0)
    is_valid_start = np.ones(len(symbols), bool)
    is_valid_start[
        concat_ranges(lengths_to_offsets(lengths)[:-1] + counts, lengths - counts)
    ] = False
    return hashes[is_valid_start[:n_windows]], counts


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = SPACE
    all_chars = pa.array([code_points.tobytes().decode("utf-32-le")])
    folded = pc.utf8_lower(pc.replace_substring_regex(all_chars, r"[^\pL\pM\pN]", " "))
    return np.frombuffer(folded[0].as_py().encode("utf-32-le"), "<u4")


def normalize_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, separated and surrounded by single spaces.

    Returns the concatenated code points and the length of each normalized text.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = _case_fold_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    is_space = code_points == SPACE
    offsets = lengths_to_offsets(lengths)
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], lengths - np.diff(
        np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    )
