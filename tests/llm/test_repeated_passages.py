"""Tests for longest previous factors and their use in removing repeated passages."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderwatch.llm import previous_factors, queries
from larderwatch.llm.repeated_passages import remove_repeats
from tests.llm.corpora import (
    collect_column,
    documents,
    create_dataframe,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import as_if_large

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=90).map(bytes)


def compute_expected_removal_masks(texts, window_size, keep_first):
    """Yield a mask for each text, with 1 for bytes to remove and 0 for bytes to keep."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in encoded
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    seen = set()
    for text, hashes in zip(encoded, hashes_by_text):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if window_hash in seen if keep_first else hash_counts[window_hash] > 1:
                mask[start : start + window_size] = b"\1" * window_size
            seen.add(window_hash)
        yield mask


@given(small_alphabet_bytes.filter(len))
@settings(deadline=None, database=None)
def test_longest_previous_factors_match_brute_force(text):
    data = np.frombuffer(text + bytes(range(1, len(text) + 1)), np.uint8)
    suffix_array, lcp = previous_factors.sort_suffixes(
        data, np.arange(len(text)), len(text)
    )

    lengths, sources = previous_factors.longest_previous_factors(suffix_array, lcp)

    for offset, (length, source) in enumerate(zip(lengths, sources)):
        match_lengths = [
            len(os.path.commonprefix([text[previous_offset:], text[offset:]]))
            for previous_offset in range(offset)
        ]
        assert length == max(match_lengths, default=0)
        assert length == 0 or match_lengths[source] == length


@given(
    st.lists(small_alphabet_bytes, max_size=5),
    st.sampled_from([(3, 1), (6, 4), (12, 8), (20, 8)]),
)
@settings(deadline=None, database=None)
def test_pieces_cover_each_window_once_and_equal_windows_share_a_key(texts, sizes):
    window_size, reach = sizes
    positions, key_by_window = [], {}

    for row, start, size, key, may_repeat in zip(
        *previous_factors.split_into_pieces(pa.array(texts, pa.binary()), *sizes)
    ):
        starts = range(start, start + size - window_size + 1)
        windows = {texts[row][offset : offset + window_size] for offset in starts}
        positions += [(row, offset) for offset in starts]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert may_repeat or len(windows) == len(starts)

    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_report_matches_brute_force(report, corpus_dir):
    docs, expected = read_rows(corpus_dir), []
    for doc, mask in zip(
        docs,
        compute_expected_removal_masks(
            [doc["text"] for doc in docs], 200, keep_first=False
        ),
    ):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip((doc["text"] or "").encode(), mask)
            if not is_removed
        )
        stats = {
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "n_spans": len(re.findall(b"\1+", mask)),
        }
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **stats,
                "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
            }
        )

    assert_same_rows(report(queries.repeated_passage_removal, corpus_dir), expected)


@pytest.mark.parametrize("keep_first", [True, False])
def test_finds_all_repeats_when_skewed_keys_overflow_buckets(spark, keep_first):
    rng = random.Random(5)
    passage = generate_text("passage", 9)
    texts = [
        generate_text(seed, 6)
        + passage[: rng.randint(20, 70)]
        + generate_text(-seed, 6)
        for seed in range(1, 150)
    ]
    texts += [generate_text("copy", 25)] * 60 + ["ab" * 3000, "z" * 45, None]
    rng.shuffle(texts)

    with as_if_large(spark):
        spans_by_doc = collect_column(
            remove_repeats(documents(spark, texts), 40, keep_first, bucket_bytes=1500),
            "removed_spans",
        )

    for spans, mask in zip(
        spans_by_doc, compute_expected_removal_masks(texts, 40, keep_first), strict=True
    ):
        assert [(span["start"], span["end"]) for span in spans] == [
            match.span() for match in re.finditer(b"\1+", mask)
        ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    rows = [(5, "0123456789"), (5, "0123456789"), (1, "abcdefghè"), (None, "abcdefghé")]
    docs = create_dataframe(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )

    row_counts = Counter(
        map(tuple, remove_repeats(docs, 8).select("doc_id", "kept_text").collect())
    )

    assert row_counts == {
        (5, "0123456789"): 2,
        (None, "abcdefghé"): 1,
        (1, "\ufffd"): 1,
    }
