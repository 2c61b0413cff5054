"""BagMinHash signatures (Ertl, 2018) of the multisets of word shingles in a batch of texts.

Each unit of an element's weight has a rate-1 Poisson process whose points are assigned to random slots. A signature
stores the minimum arrival time per slot. Two bags agree in a slot if and only if the earliest point of their union
comes from a shared unit, so the fraction of equal slots is an unbiased estimate of weighted Jaccard similarity.

Units are not simulated individually. They are grouped into weight levels (0, 1], (1, 2], (2, 4] and so on. Each
level has one process, with the combined rate of its units, that assigns every point to one of them. Points are
generated in ascending order, so a process stops as soon as it passes the maximum value in its signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from larderwatch.llm import arrays

# Times are fixed-point integers, so their sums are exact and independent of how many points are drawn per batch.
_FIXED_POINT_SCALE = 2.0**40
_EMPTY_SLOT = np.iinfo(np.int64).max
_POINT_BATCH_SIZE = 1 << 14


class Bags(NamedTuple):
    """A flattened batch of multisets: distinct ``elements``, their integer ``weights``, and per-bag ``lengths``."""

    elements: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return arrays.segment_sums(self.weights, self.lengths)

    def units(self) -> np.ndarray:
        """Return one hash per unit of weight. The set overlap of these hashes equals the bags' multiset overlap."""
        return arrays.mix64(
            np.repeat(self.elements, self.weights)
            + arrays.concat_ranges(0, self.weights).view(np.uint64)
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a bag of ASCII-lowercased word shingles for each text.

    A text that is empty or has fewer than ``shingle_size`` words produces a single shingle.
    """
    word_hashes, word_counts = arrays.hash_words(pc.ascii_lower(texts))
    pad_lengths = np.maximum(shingle_size - word_counts, 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(np.cumsum(word_counts), pad_lengths), 0
    )
    shingles, n_shingles = arrays.hash_windows(
        word_hashes, word_counts + pad_lengths, shingle_size
    )

    bag_ids = arrays.lengths_to_segment_ids(n_shingles)
    codes, _ = pd.factorize(shingles + bag_ids.view(np.uint64))
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return Bags(
        arrays.mix64(shingles[first_indices]),
        np.bincount(codes),
        np.bincount(bag_ids[first_indices]),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute the signature matrix, with one row of ``n_slots`` values per bag."""
    n_levels = np.frexp(bags.weights - 1)[1] + 1
    element_idx = arrays.lengths_to_segment_ids(n_levels)
    levels = arrays.concat_ranges(0, n_levels)
    lower_bounds = (1 << levels) >> 1
    # Per-process state: bag id, seed, units in the level, the element's weight above the lower bound, last arrival time.
    bag_ids = arrays.lengths_to_segment_ids(bags.lengths)[element_idx]
    seeds = arrays.mix64(bags.elements[element_idx] + levels.view(np.uint64))
    n_units, residuals = (
        np.maximum(lower_bounds, 1),
        bags.weights[element_idx] - lower_bounds,
    )
    last_times = np.zeros(len(bag_ids), np.int64)

    signatures = np.full((len(bags.lengths), n_slots), _EMPTY_SLOT)
    n_drawn = 0
    while len(bag_ids):
        draw_idx = np.arange(
            n_drawn,
            n_drawn + min(max(_POINT_BATCH_SIZE // len(bag_ids), 1), n_slots),
            dtype=np.uint64,
        )
        n_drawn += len(draw_idx)
        random_bits = arrays.mix64(seeds + draw_idx[:, None] * arrays.GOLDEN_GAMMA)
        interarrival_times = -np.log(
            ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
        ) * (_FIXED_POINT_SCALE / n_units)
        times = interarrival_times.astype(np.int64)
        times[0] += last_times
        if len(draw_idx) > 1:
            np.cumsum(times, axis=0, out=times)

        random_bits = arrays.mix64(random_bits)
        slots = ((random_bits >> 32) * n_slots >> 32).view(np.int64)
        accepted = (random_bits.view(np.int64) & (n_units - 1)) < residuals
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * n_slots + slots).ravel(),
            np.where(accepted, times, _EMPTY_SLOT).ravel(),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        bag_ids, seeds, n_units, residuals, last_times = (
            x[active] for x in (bag_ids, seeds, n_units, residuals, times[-1])
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Slots are salted by position so different bands don't share keys."""
    slot_hashes = arrays.mix64(
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    return slot_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
