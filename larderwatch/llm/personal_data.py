"""Finding and masking personal data by weak supervision.

Nobody labels spans by hand. Regex, gazetteer and context labelers vote on every proposed span of the corpus.
Expectation-maximisation works out from their agreements how reliable each is (Dawid and Skene, 1979), which gives
every span a probability of being personal. A logistic classifier is trained on those, and has the last word.

Spans with equal evidence are interchangeable, so Spark only counts each pattern of evidence. The number of possible
patterns depends on the labelers and not on the corpus, and the models are fitted on that small table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import arrays, frames
from larderwatch.llm.span_labelers import (
    LABELERS,
    SPAN_FEATURES,
    Span,
    build_feature_vector,
    find_candidate_spans,
)

# Prior on labeler reliability, equivalent to 17 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Clip the estimates: labelers are designed to beat chance, and are never as independent as the model assumes.
_RELIABILITY_RANGE = (0.7, 0.97)
# The log odds that a span is PII when all labelers abstain.
_ABSTAIN_LOG_ODDS = -0.5
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_PII_RESULT_TYPE = "personal_spans array<struct<kind: string, start: bigint, end: bigint>>, masked_text string"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions. ``counts`` is the span count per row of ``votes``."""
    # A single vote carries no information about agreement and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft ``targets`` using damped Newton steps and a unit-variance Gaussian prior."""
    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior_mean
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic PII classifier with feature ``weights``, a ``bias`` and the labelers' ``reliabilities`` by name."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    bias: float

    def probability(self, span: Span) -> float:
        """Return the probability that the span is PII."""
        return float(_sigmoid(self.weights @ build_feature_vector(span) + self.bias))


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(
            build_feature_vector(span)
            for _, span in find_candidate_spans(batch["text"])
        )
        columns = pa.array(list(counts), pa.list_(pa.int8())), pa.array(
            counts.values(), pa.int64()
        )
        yield pa.record_batch(list(columns), ["evidence", "count"])


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans in ``text``. If there are none, labelers keep their prior reliability."""
    texts = docs.select(frames.text_or_empty().alias("text"))
    partial_counts = frames.map_batches(
        texts, _count_evidence, "evidence array<tinyint>, count bigint"
    )
    patterns = sorted(partial_counts.groupBy("evidence").agg(F.sum("count")).collect())
    features = np.array([[*vector, 1] for vector, _ in patterns], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES) + 1
    )
    counts = np.array([count for _, count in patterns], float)
    votes = features[:, : len(LABELERS)]

    reliabilities = estimate_reliabilities(votes, counts)
    targets = _sigmoid(
        np.where(votes.any(axis=1), votes @ _logit(reliabilities), _ABSTAIN_LOG_ODDS)
    )
    prior_mean = np.concatenate(
        [_logit(reliabilities), np.zeros(len(SPAN_FEATURES)), [_ABSTAIN_LOG_ODDS]]
    )
    *weights, bias = fit_logistic(features, targets, counts, prior_mean)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), np.array(weights), bias
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_and_mask_pii(
    texts: pa.Array, classifier: SpanClassifier, threshold: float
) -> pa.Array:
    text_list = texts.to_pylist()
    spans = [[] for _ in text_list]
    coverage = [bytearray(len(text)) for text in text_list]
    for row, span in find_candidate_spans(texts):
        if span.kind.is_certain:
            should_report = span.kind.is_well_formed(span.value)
        else:
            should_report = (
                0 in coverage[row][span.start : span.end]
                and classifier.probability(span) > threshold
            )
        if should_report:
            spans[row].append((span.kind.name, span.start, span.end))
            coverage[row][span.start : span.end] = b"\1" * len(span.value)
    masked = pa.array(map(_mask_spans, text_list, spans), pa.string())
    return arrays.to_struct_array(
        personal_spans=pa.array(spans, _SPANS_ARROW_TYPE), masked_text=masked
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``personal_spans`` (``kind``, ``start``, ``end``) and ``masked_text``, with each span replaced by ``[KIND]``.

    Offsets are in code points with an exclusive end, and spans are ordered by kind, then start. Well-formed email
    and IP addresses, card numbers and international phone numbers are always reported, even where they overlap. Any
    other span is reported if its probability exceeds ``threshold`` and it isn't already fully covered.

    Null or empty texts have no spans and are left unchanged. Rows are processed independently, without a shuffle.
    """
    pii_result = frames.map_texts(
        lambda texts: _detect_and_mask_pii(texts, classifier, threshold),
        _PII_RESULT_TYPE,
    )
    docs = frames.with_struct_fields(docs, pii_result)
    return docs.withColumn(
        "masked_text", F.when(F.col("text").isNotNull(), F.col("masked_text"))
    )
