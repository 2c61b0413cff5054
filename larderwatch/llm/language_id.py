"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
with one bit per language in each cell, so the bitwise AND of an n-gram's cells gives all languages that contain it.
The predicted language is the one with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.llm import arrays
from larderwatch.llm.frames import (
    checkpoint,
    map_batches,
    map_texts,
    text_batch_slices,
    with_struct_fields,
)

UNDETERMINED = "und"
# With the default settings, the filters for this many languages take 128 MB.
MAX_LANGUAGES = 1024

_LANGUAGES_PER_PLANE = 8
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilterConfig:
    """Settings for n-gram selection and Bloom filter size.

    Attributes:
        widths: the n-gram lengths.
        min_share: the minimum relative frequency of an n-gram within a language for it to enter that filter.
        min_ratio: the minimum ratio of that frequency to the n-gram's highest frequency in any language. On a large
            corpus, this prevents quotations and mislabelled rows from adding every n-gram to every filter.
        address_bits: each filter has ``2 ** address_bits`` cells.
        n_hashes: the number of hash functions, and so of cells per n-gram.
    """

    widths: Sequence[int] = (3, 5)
    min_share: float = 2e-6
    min_ratio: float = 0.2
    address_bits: int = 20
    n_hashes: int = 2

    def cells(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-grams' cell indices for each hash function."""
        for _ in range(self.n_hashes):
            ngrams = (ngrams ^ (ngrams >> 32)) * arrays.GOLDEN_GAMMA
            yield (ngrams >> (64 - self.address_bits)).view(np.int64)

    def grams(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the n-gram hashes and the n-gram count per text, for each width."""
        code_points, lengths = arrays.normalize_to_code_points(texts)
        return [
            arrays.hash_windows(code_points.astype(np.uint64), lengths, width)
            for width in self.widths
        ]


DEFAULT_FILTER_CONFIG = LanguageFilterConfig()


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all ``languages``, packed into ``planes`` of eight, with their false positive rates."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    settings: LanguageFilterConfig

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, as a text-by-language matrix."""
        hits = np.zeros((len(texts), len(self.planes), _LANGUAGES_PER_PLANE))
        totals = np.zeros(len(texts))
        for ngrams, counts in self.settings.grams(texts):
            totals += counts
            cells, bin_offsets = list(self.settings.cells(ngrams)), np.repeat(
                256 * np.arange(len(texts)), counts
            )
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(cell) for cell in cells])
                # A histogram of the masks gives the population counts of all eight bits in one matrix product.
                histogram = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
                hits[:, plane_idx] += histogram.reshape(-1, 256) @ _BITS_OF_MASK
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its score for each text."""
        if not self.languages:
            return arrays.to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                lang_score=np.zeros(len(texts)),
            )
        scores = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return arrays.to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            lang_score=pc.if_else(has_letter, scores.max(axis=1), 0.0),
        )


def _count_ngrams(
    labelled_docs: DataFrame, settings: LanguageFilterConfig
) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for batch_slice in text_batch_slices(texts, 1 << 20):
                    for ngrams, _ in settings.grams(texts[batch_slice]):
                        hashes, counts = np.unique(
                            ngrams.view(np.int64), return_counts=True
                        )
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(hashes)),
                                "gram": hashes,
                                "count": counts,
                            }
                        )

    partial_counts = map_batches(
        labelled_docs, count_per_batch, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit_language_filters(
    docs: DataFrame, settings: LanguageFilterConfig = DEFAULT_FILTER_CONFIG
) -> LanguageFilters:
    """Fit the filters on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    A language has at most ``1 / min_share`` n-grams. Executors build the filters, and only the filters are collected.
    """
    labelled_docs = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    counts = checkpoint(_count_ngrams(labelled_docs, settings), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    frequencies = counts.join(F.broadcast(totals), "lang").withColumn(
        "share", F.col("count") / F.col("total")
    )
    selected_ngrams = (
        frequencies.filter(F.col("share") >= settings.min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= settings.min_ratio * F.col("greatest"))
    )

    def build_filter(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << settings.address_bits, bool)
        for cells in settings.cells(rows["gram"].to_numpy().view(np.uint64)):
            bits[cells] = True
        return pa.table(
            {"lang": rows["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters_df = (
        selected_ngrams.select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    filters = sorted(filters_df.collect())
    planes = np.zeros(
        (-(-len(filters) // _LANGUAGES_PER_PLANE), 1 << settings.address_bits), np.uint8
    )
    fill_ratios = np.zeros(len(filters))
    for lang_idx, (_, packed_bits) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        planes[lang_idx // _LANGUAGES_PER_PLANE] |= bits << (
            lang_idx % _LANGUAGES_PER_PLANE
        )
        fill_ratios[lang_idx] = bits.mean()
    return LanguageFilters(
        [lang for lang, _ in filters], planes, fill_ratios**settings.n_hashes, settings
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction (0 to 1) of the text's n-grams found in that language.

    Uses the full text and no other column, and requires no shuffle. Null texts and texts without letters get 'und'
    with a score of 0, as do all texts if no language was fitted. Ties go to the language that sorts first by name.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = map_texts(
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred string, lang_score double",
    )
    return with_struct_fields(docs, prediction)
