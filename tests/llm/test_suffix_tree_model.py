"""Tests for the probabilistic suffix tree language model."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from larderwatch.llm import queries, suffix_tree_model
from larderwatch.llm.frames import checkpoint
from larderwatch.llm.suffix_tree_model import (
    TreeSettings,
    fit_language_model,
    score_texts,
)
from tests.llm.corpora import documents, create_dataframe, read_rows
from tests.llm.statements import run_duckdb_query
from tests.support.compare import assert_same_rows, select_fields
from tests.support.sessions import as_if_large, settings, shuffled_rows


def phrases(seed, count=60):
    """Generate random words mixed with phrases whose last word is determined by the word three positions earlier."""
    choices = ["red and then stop", "green and then go", *"abcdef"]
    return " ".join(random.Random(seed).choices(choices, k=count))


def make_unique_word_texts(count, length):
    """Return texts in which every word is unique across the corpus."""
    return [
        " ".join(f"w{i}x{position}" for position in range(length)) for i in range(count)
    ]


def compute_expected_scores(training_texts, texts):
    """Score texts with a token-by-token reference implementation of the default model."""

    def extract_ngrams(text):
        tokens = (None, *text.split(), None)
        return [tokens[max(end - 4, 0) : end + 1] for end in range(1, len(tokens))]

    counts = Counter(
        ngram[start:]
        for text in training_texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts_by_context = defaultdict(dict)
    for ngram, count in counts.items():
        if count >= 3:
            counts_by_context[ngram[:-1]][ngram] = count

    @cache
    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        continuations = counts_by_context[ngram[:-1]]
        total = counts[ngram[:-1]]
        backoff_prob = compute_probability(ngram[1:])
        outcomes = [
            (count, compute_probability(entry[1:]))
            for entry, count in continuations.items()
        ]
        residual_count = total - sum(continuations.values())
        residual_prob = 1 - sum(expected for _, expected in outcomes)
        divergence = sum(
            n * math.log(n / (total * expected))
            for n, expected in [*outcomes, (residual_count, residual_prob)]
            if n
        )
        if divergence <= math.log(sum(unigram_counts)) / 2 * len(continuations):
            return backoff_prob
        adjusted_count = (
            continuations[ngram] - 0.75
            if ngram in continuations
            else residual_count * backoff_prob / residual_prob
        )
        return (adjusted_count + (4 + 0.75 * len(continuations)) * backoff_prob) / (
            total + 4
        )

    return [
        sum(math.log10(compute_probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*map(phrases, range(60)), "once twice twice"])
    )


def test_root_scores_match_reference_sql(report, corpus_dir):
    ids = [row["doc_id"] for row in read_rows(corpus_dir)]
    held_out = pa.array(
        [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids], pa.bool_()
    )
    folds = pa.table({"doc_id": pa.array(ids, pa.int64()), "held_out": held_out})

    rows = report(queries.language_model_scores, corpus_dir)

    base_scores = select_fields(
        rows, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(
        base_scores, run_duckdb_query("word_count_scores", corpus_dir, folds=folds)
    )
    assert all(-np.inf < row["score"] < 0 for row in rows)


def test_tree_outperforms_unigram_baseline_on_held_out_texts(report, sample_dir):
    rows = [
        row
        for row in report(queries.language_model_scores, sample_dir)
        if row["held_out"]
    ]

    assert sum(row["score"] for row in rows) > sum(row["base_score"] for row in rows)


def test_scoring_uses_longest_matching_context(spark, model):
    texts = ["a red and then stop b", "a red and then go b", "a RED and then stop b"]

    likely, unlikely, uppercase = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )

    assert likely.score > unlikely.score + 2
    assert likely.root_score == pytest.approx(unlikely.root_score, abs=0.2)
    assert uppercase.score == likely.score


def test_prunes_uninformative_contexts(model):
    depth_three, depth_four = model.tree.depths[2:]

    # 'red and then' and 'green and then' determine the next word. Of the thousand or so other contexts, a few survive by chance.
    assert np.count_nonzero(10**depth_three.log_probability > 0.99) == 2
    assert len(depth_three.contexts) + len(depth_four.contexts) < 10


def test_retains_no_contexts_for_independent_words(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=300)) for _ in range(20)]

    tree = fit_language_model(documents(spark, texts), TreeSettings(max_depth=2)).tree

    assert [len(depth.contexts) for depth in tree.depths] == [0, 0]


def test_probabilities_sum_to_one_for_every_context(model):
    tree = model.tree
    word_ids = range(-1, len(model.tree.words))
    # The unknown token also represents the rare words 'once' and 'twice', weighted by their smoothed counts.
    weights = np.array([(0.1 + 1.1 + 2.1) / 0.1, *[1] * len(tree.words)])
    sequences = np.array(list(product(word_ids, repeat=4)))

    last_token_log_probs = tree.log_probabilities(
        np.insert(sequences, 0, -1, axis=1).ravel()
    )[4::5]

    assert 10 ** last_token_log_probs.reshape(
        -1, len(word_ids)
    ) @ weights == pytest.approx(1)


def test_all_words_are_unknown_without_training_data(spark):
    scores = score_texts(
        documents(spark, ["a b", None]), fit_language_model(documents(spark, []))
    )

    assert sorted(scores.select("n_tokens", "n_known", "score").collect()) == [
        (1, 0, 0),
        (3, 0, 0),
    ]


def test_learns_rare_context_in_large_corpus(spark):
    training_texts = (
        ["a " * 100_000] * 42
        + ["salt pepper", "salt vinegar"] * 4
        + ["pepper", "sugar"] * 4
    )
    model = fit_language_model(
        documents(spark, training_texts), TreeSettings(max_depth=1)
    )

    seen, unseen = (
        score_texts(documents(spark, ["salt vinegar", "salt sugar"]), model)
        .orderBy("doc_id")
        .collect()
    )

    assert seen.root_score == pytest.approx(unseen.root_score)
    assert seen.score > unseen.score + 5


@pytest.mark.parametrize("broadcast_share", [1e-6, 0.01, 1])
def test_scores_match_reference_for_any_broadcast_share(
    spark, monkeypatch, broadcast_share
):
    monkeypatch.setattr(suffix_tree_model, "_TOKENS_PER_JOIN", 400)
    training_texts = [
        *map(phrases, range(60)),
        *["p q r s t", "o q r s u", "alone", ""] * 9,
        "once twice twice",
    ]
    texts = [
        *training_texts[55:],
        phrases("new"),
        "p q r s u",
        "q r new once red and then go",
    ]

    model = fit_language_model(
        documents(spark, training_texts), TreeSettings(broadcast_share=broadcast_share)
    )

    scores = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        compute_expected_scores(training_texts, texts), rel=1e-9
    )


def test_scoring_shuffles_far_fewer_rows_than_rare_word_occurrences(spark, model):
    docs = documents(spark, ["once twice " * 5_000] * 8)

    with as_if_large(spark), shuffled_rows(spark) as rows_by_stage:
        scores = score_texts(docs, model).collect()

    assert [row.n_known for row in scores] == [10_001] * 8
    assert 0 < sum(rows_by_stage) < 1_000


def test_per_row_scores_are_correct_across_blocks_and_replicated_buckets(
    spark, monkeypatch, model
):
    monkeypatch.setattr(suffix_tree_model, "_BLOCK_BYTES", 200)
    monkeypatch.setattr(suffix_tree_model, "_KEYS_PER_BUCKET", 4)
    ids = [None, 7, 7] * 5
    texts = [None, "", *(f"{phrases(i, 9)} new {'twice ' * i}" for i in range(13))]
    docs = create_dataframe(
        spark,
        "documents",
        ({"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)),
    )
    expected_scores = compute_expected_scores(
        [*map(phrases, range(60)), "once twice twice"], [text or "" for text in texts]
    )

    scores = score_texts(docs, model).select("doc_id", "score")

    assert_same_rows(
        scores,
        [
            {"doc_id": doc_id, "score": score}
            for doc_id, score in zip(ids, expected_scores)
        ],
    )


def test_rare_ngrams_from_many_tasks_are_merged_into_one_row_per_bucket(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = fit_language_model(
            documents(spark, make_unique_word_texts(20, 100)), TreeSettings(max_depth=1)
        )

    assert model.rare.count() == model.n_buckets


def test_multi_row_buckets_preserve_all_ngrams(spark):
    docs = documents(spark, make_unique_word_texts(20, 1_000))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        model = fit_language_model(docs, TreeSettings(max_depth=1))

    scores = score_texts(docs, model).collect()

    assert model.rare.count() == 2 * model.n_buckets
    assert [row.n_known for row in scores] == [1_001] * 20


def test_batched_scoring_checkpoints_one_batch_of_lookups_at_a_time(spark, monkeypatch):
    docs = documents(spark, make_unique_word_texts(200, 500))
    model = fit_language_model(docs, TreeSettings(max_depth=1))

    def score_and_measure_peak_bytes(tokens_per_join):
        checkpoint_paths, sizes = [], []

        def checkpoint_spy(df, purpose):
            checkpointed_df = checkpoint(df, purpose)
            checkpoint_paths.extend(
                Path(urlparse(uri).path) for uri in checkpointed_df.inputFiles()
            )
            sizes.append(
                sum(path.stat().st_size for path in checkpoint_paths if path.exists())
            )
            return checkpointed_df

        monkeypatch.setattr(suffix_tree_model, "checkpoint", checkpoint_spy)
        monkeypatch.setattr(suffix_tree_model, "_TOKENS_PER_JOIN", tokens_per_join)
        return sorted(score_texts(docs, model).collect()), max(sizes)

    (unbatched_scores, unbatched_bytes), (batched_scores, batched_bytes) = map(
        score_and_measure_peak_bytes, (10**9, 1_000)
    )

    assert batched_scores == unbatched_scores and len(batched_scores) == 200
    assert batched_bytes < unbatched_bytes / 2
