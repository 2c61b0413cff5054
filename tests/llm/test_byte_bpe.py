"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from larderwatch.llm import byte_bpe, queries
from larderwatch.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows

GPT2_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"''  \n\t.!1é日😀\xa0\x1c\x85", "s", "ll", "re", "the", "   ", "aaaa"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "plain",
        pat_str=GPT2_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_round_trip_report_matches_tiktoken(report, corpus_dir, library):
    def build_expected_row(doc_id, text, **_):
        token_ids = library.encode_ordinary(text or "")
        return {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }

    assert_same_rows(
        report(queries.token_round_trip, corpus_dir),
        [build_expected_row(**doc) for doc in read_rows(corpus_dir)],
    )


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 12),
    st.integers(0, 8),
)
@settings(deadline=None, database=None, max_examples=1000)
def test_chunked_pretokenization_matches_full_text(text, chunk_size, overlap):
    chunk_boundaries = [
        [
            start + boundary
            for boundary in byte_bpe.sure_boundaries(
                text[start : start + chunk_size + overlap]
            )
        ]
        for start in range(0, len(text), chunk_size)
    ]

    assert byte_bpe.stitched_pieces(
        text, chunk_boundaries
    ) == byte_bpe.PRETOKENIZER_PATTERN.findall(text)


def test_pretokenizer_matches_tiktoken_for_every_code_point(library):
    # Punctuation consumes the apostrophe of the following contraction, so a misclassified character changes the IDs.
    for start in (*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)):
        text = "".join(
            f" {chr(code_point)}'s" for code_point in range(start, start + 0x800)
        )
        token_ids = [
            token
            for piece in byte_bpe.PRETOKENIZER_PATTERN.findall(text)
            for token in library.encode_ordinary(piece)
        ]

        assert token_ids == library.encode_ordinary(
            text
        ), f"U+{start:04X} and following"


def test_merges_match_tiktoken_for_short_and_long_pieces(vocabulary, library):
    rng = random.Random(8)
    alphabets = ["a", "ab", "etaoinshr", "=-", "0123456789", " ", "日本語"]
    pieces = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (*range(1, 60), 3000)
    ]

    assert vocabulary.encode(pa.array(pieces)).to_pylist() == list(
        map(library.encode_ordinary, pieces)
    )


def test_token_ids_are_independent_of_chunking(spark, vocabulary, library):
    random_text = "".join(random.Random(9).choices(FRAGMENTS, k=3000))
    texts = [*EDGE_CASE_TEXTS, random_text, random_text, generate_text(1, 500, "ru")]

    encoded = byte_bpe.encode_texts(
        documents(spark, texts), vocabulary, chunk_chars=37, overlap_chars=6
    )

    assert collect_column(encoded, "token_ids") == [
        library.encode_ordinary(text or "") for text in texts
    ]


def test_decode_returns_raw_bytes_for_partial_characters(spark, vocabulary, library):
    token_ids = library.encode_ordinary("😀")
    df = spark.createDataFrame(
        [(0, token_ids[:1]), (1, token_ids[1:]), (2, None)],
        "doc_id bigint, token_ids array<int>",
    )

    head, tail, decoded_null = collect_column(
        byte_bpe.decode_ids(df, vocabulary), "decoded"
    )

    assert head and tail and head + tail == "😀".encode()
    assert decoded_null == b""


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.tokens)]]))
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
