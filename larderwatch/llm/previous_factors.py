"""Per-task routines for finding repeated passages: minimizer-based splitting and longest previous factors (LPF).

A *window* is the first ``window_size`` bytes of a suffix. Its *key* is its minimizer: the smallest fingerprint among
its ``n_kmers`` substrings (k-mers) of ``window_size - n_kmers + 1`` bytes. Identical windows have the same key, as
do most adjacent ones. A *piece* is the text covered by a run of consecutive windows with the same key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from larderwatch.llm import arrays

MAX_PIECE_WINDOWS = 2048
_WINDOW_BATCH_SIZE = 1 << 14


class Pieces(NamedTuple):
    """Each piece's source row, byte offset, size and key, and whether it may contain a repeated window (``loops``)."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray
    loops: np.ndarray


def _fingerprints(data: np.ndarray, kmer_size: int) -> np.ndarray:
    """Hash every substring of ``kmer_size`` bytes using prefix doubling."""
    hashes, width = (
        (arrays.sliding_uint64_view(data).copy(), 8)
        if kmer_size >= 8
        else (data.astype(np.uint64), 1)
    )
    while width < kmer_size:
        step = min(width, kmer_size - width)
        combined = hashes[:-step] * arrays.GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, width = combined, width + step
    return arrays.mix64(hashes).view(np.int64)


def _window_keys(
    data: np.ndarray, window_size: int, n_kmers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and whether it may occur twice there. ``n_kmers`` must be a power of two."""
    keys = _fingerprints(data, window_size - n_kmers + 1)
    tied = np.zeros(len(keys), bool)
    for step in (1 << power for power in range(n_kmers.bit_length() - 1)):
        tied = tied[:-step] | tied[step:] | (keys[:-step] == keys[step:])
        keys = np.minimum(keys[:-step], keys[step:])
    return keys, tied


def split_into_pieces(texts: pa.Array, window_size: int, n_kmers: int) -> Pieces:
    """Split the texts into pieces so that every window belongs to exactly one piece."""
    data, offsets = arrays.get_string_buffers(texts)
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    is_boundary, is_tied = np.zeros((2, len(data) + 1), bool)
    min_pieces = -(-n_windows // MAX_PIECE_WINDOWS)
    is_boundary[
        np.repeat(offsets[:-1], min_pieces)
        + MAX_PIECE_WINDOWS * arrays.concat_ranges(0, min_pieces)
    ] = True
    is_boundary[offsets[:-1] + n_windows] = True

    key_chunks = [np.empty(0, np.int64)]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        keys, tied = _window_keys(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size],
            window_size,
            n_kmers,
        )
        batch_slice = slice(batch_start, batch_start + len(keys))
        is_tied[batch_slice] = tied
        is_boundary[batch_slice][1:] |= keys[1:] != keys[:-1]
        key_chunks.append(
            keys[:_WINDOW_BATCH_SIZE][is_boundary[batch_slice][:_WINDOW_BATCH_SIZE]]
        )

    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    start = boundaries[:-1] - offsets[row]
    windows = np.diff(boundaries)
    may_repeat = (windows > n_kmers) | np.logical_or.reduceat(is_tied, boundaries)[:-1]
    valid = np.flatnonzero(start < n_windows[row])
    return Pieces(
        row[valid],
        start[valid],
        windows[valid] + window_size - 1,
        np.concatenate(key_chunks)[valid],
        may_repeat[valid],
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for ``starts``, comparing ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)
    suffix_array = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    sorted_prefixes = prefixes[starts[suffix_array]]
    mismatches = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def _previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix array entry's LCP with its previous smaller value, along with that value.

    The search uses vectorized pointer jumping. An entry stops with length 0 once its LCP falls below ``min_length``.
    """
    nearest = np.arange(len(suffix_array)) - 1
    length = lcp.copy()
    active = np.flatnonzero(length >= min_length)
    while len(active := active[suffix_array[nearest[active]] > suffix_array[active]]):
        skipped = nearest[active]
        length[active], nearest[active] = (
            np.minimum(length[active], length[skipped]),
            nearest[skipped],
        )
        active = active[length[active] >= min_length]
    return np.where(length >= min_length, length, 0), suffix_array[nearest]


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (0 if below ``min_length``) and source position of each position's longest earlier match.

    The earlier suffix with the longest common prefix is always the previous or next smaller value
    in the suffix array (Crochemore and Ilie, 2008).
    """
    prev_lcp, prev_pos = _previous_smaller(suffix_array, lcp, min_length)
    next_lcp, next_pos = (
        values[::-1]
        for values in _previous_smaller(
            suffix_array[::-1], np.roll(lcp[::-1], 1), min_length
        )
    )
    lengths, sources = np.empty((2, len(suffix_array)), np.int64)
    lengths[suffix_array], sources[suffix_array] = np.maximum(
        prev_lcp, next_lcp
    ), np.where(prev_lcp >= next_lcp, prev_pos, next_pos)
    return lengths, sources
