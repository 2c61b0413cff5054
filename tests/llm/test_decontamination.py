"""Tests for edit-distance matching of benchmark items. The perturbed copies of the items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderwatch.llm import queries
from larderwatch.llm.decontamination import (
    ItemMatcher,
    MatchConfig,
    find_benchmark_items,
    substring_distance,
)
from tests.llm.corpora import (
    collect_column,
    documents,
    create_dataframe,
    generate_text,
    read_rows,
)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def compute_reference_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=80))
@settings(deadline=None, database=None)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == compute_reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25])
def test_prefilters_have_no_false_negatives_near_edit_threshold(error_rate):
    rng = random.Random(error_rate)
    items = [normalize_text(generate_text(size, size)) for size in (5, 9, 20, 45)] + [
        "la " * 12 + "di"
    ]
    texts = []
    for seed in range(80):
        item = rng.choice(items)
        n_edits = int(len(item) * error_rate) + rng.randint(-1, 3)
        texts.append(
            generate_text(seed, 5) * (seed % 2)
            + apply_random_edits(item, n_edits, rng)
            + generate_text(-seed, 5) * (seed % 3)
        )
    matcher = ItemMatcher(
        pa.table({"item_id": range(len(items)), "text": items}), MatchConfig(error_rate)
    )

    matches_per_text = matcher.match(pa.array(texts)).to_pylist()

    assert 10 < sum(map(bool, matches_per_text)) < len(texts)
    for text, matches in zip(texts, matches_per_text):
        distances = {
            item_id: compute_reference_edit_distance(item, f" {normalize_text(text)} ")
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: distance
            for item_id, distance in distances.items()
            if distance <= len(items[item_id]) * error_rate
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


def test_report_flags_documents_containing_benchmark_items(report, corpus_dir):
    items = [
        item
        for row in read_rows(corpus_dir, "benchmark")
        if len(item := normalize_text(row["text"])) >= 20
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"]) for doc in read_rows(corpus_dir)
    }

    flagged = {
        row["doc_id"]: row["contaminated"]
        for row in report(queries.benchmark_contamination, corpus_dir)
    }

    assert flagged == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_handles_edge_case_items_in_single_or_multiple_blocks(spark, block_bytes):
    en_item = generate_text("one", 20)
    ru_item = generate_text("two", 20, "ru")
    items = [
        (1, en_item),
        (1, en_item),
        (7, en_item),
        (None, ru_item),
        (3, None),
        (4, "Yes."),
    ]
    benchmark = create_dataframe(
        spark,
        "benchmark",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )
    texts = [
        en_item.upper().replace(" ", " —\n"),
        f"So {ru_item[:40]}{ru_item[41:]}",
        en_item[:60],
        en_item[60:],
        "Yes.",
        None,
    ]

    result = find_benchmark_items(
        documents(spark, texts), benchmark, MatchConfig(block_bytes=block_bytes)
    )

    matches = [
        [tuple(match.values()) for match in matches]
        for matches in collect_column(result, "matches")
    ]
    assert matches == [[(1, 0), (7, 0)], [(None, 1)], [], [], [], []]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_warns_about_items_below_minimum_length(spark, block_bytes):
    items = [generate_text("one", 20), "Yes.", "Salt and pepper"]
    benchmark = create_dataframe(
        spark,
        "benchmark",
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)],
    )

    with pytest.warns(UserWarning, match="under 20 characters: 2$"):
        find_benchmark_items(
            documents(spark, items), benchmark, MatchConfig(block_bytes=block_bytes)
        )
