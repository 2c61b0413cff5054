"""Tests for BagMinHash signatures and near-duplicate clustering."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from larderwatch.llm import arrays, queries
from larderwatch.llm.bag_minhash import Bags, compute_signatures
from larderwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    ASCII_LOWER,
    WORD_PATTERN,
    documents,
    create_dataframe,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import as_if_large


def compute_expected_duplicate_classes(texts):
    bags, doc_ids_by_shingle = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, ids in doc_ids_by_shingle.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += min(bags[a][shingle], bags[b][shingle])

    classes = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return [
        {
            "doc_id": doc_id,
            "class_id": min(members),
            "class_size": len(members),
            "is_duplicate": doc_id != min(members),
        }
        for doc_id, members in classes.items()
    ]


def make_weighted_bags(*weights):
    elements = [np.flatnonzero(row) for row in weights]
    hashes = arrays.mix64(np.concatenate(elements).view(np.uint64))
    return Bags(
        hashes,
        np.concatenate([row[row > 0] for row in weights]),
        np.array(list(map(len, elements))),
    )


@pytest.mark.parametrize(
    ("n_elements", "heaviest"), [(1, 9), (3, 1000), (500, 2), (500, 40)]
)
def test_signature_match_rate_estimates_weighted_jaccard(n_elements, heaviest):
    a, b = np.random.default_rng(4).integers(n_elements < 10, heaviest, (2, n_elements))

    signature_a, signature_b = compute_signatures(make_weighted_bags(a, b), 8000)

    assert np.mean(signature_a == signature_b) == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def test_signatures_are_batch_independent_and_union_is_elementwise_minimum():
    a, b = np.random.default_rng(5).integers(0, 6, (2, 30))

    signatures = compute_signatures(
        make_weighted_bags(a, b, np.maximum(a, b), np.ones(50_000, np.int64)), 160
    )

    assert (signatures[0] == compute_signatures(make_weighted_bags(a), 160)).all()
    assert (signatures[2] == np.minimum(signatures[0], signatures[1])).all()


def test_report_matches_brute_force(report, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(corpus_dir)}

    assert_same_rows(
        report(queries.near_duplicate_classes, corpus_dir),
        compute_expected_duplicate_classes(texts),
    )


def test_classes_match_brute_force_for_variants_edit_chains_and_shared_prefixes(spark):
    rng = random.Random(6)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice("xy")
        return " ".join(words)

    variants = [
        apply_random_edits(generate_text("cloud", 100), rng.randint(1, 4))
        for _ in range(150)
    ]
    edit_chain = [generate_text("chain", 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2))
    shared_prefix_texts = [
        f"{generate_text('passage', 60)} {generate_text(seed, 25)}"
        for seed in range(100)
    ]
    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    # The 12- and 14-word texts have a Jaccard similarity of exactly 0.8. A repeated word has the same shingle set at any length.
    edge_cases = [
        letters[:23],
        letters[:27],
        letters[29:],
        letters[29:].upper(),
        "la " * 20,
        "la " * 40,
        None,
        " ",
    ]
    texts = [
        *variants,
        *edit_chain,
        *shared_prefix_texts,
        *(apply_random_edits(text, 1) for text in shared_prefix_texts[:20]),
        *[variants[0]] * 100,
        *edge_cases,
    ]
    rng.shuffle(texts)

    with as_if_large(spark):
        actual = near_duplicate_classes(
            documents(spark, texts), SimilarityConfig(block_shingles=4000)
        ).toArrow()

    assert_same_rows(actual, compute_expected_duplicate_classes(dict(enumerate(texts))))


def test_deduplicates_heavily_repeated_row_and_preserves_columns(spark):
    unique_rows = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 60)} for doc_id in range(80)
    ]
    repeated_row = {"text": generate_text("hot", 100)}
    near_duplicate_row = {"doc_id": 80, "text": generate_text("hot", 100) + " more"}
    docs = create_dataframe(
        spark, "documents", [*unique_rows, near_duplicate_row, *[repeated_row] * 40]
    )
    docs = docs.selectExpr("*", "map('a', 1) AS `odd.name`", "0 AS doc")

    with as_if_large(spark):
        deduplicated = drop_near_duplicates(docs).toArrow()

    assert deduplicated.column_names == docs.columns
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter([None, *range(80)])
