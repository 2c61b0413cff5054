"""Weak supervision of personal data. All names, addresses, numbers and keys are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from larderwatch.llm import personal_data, queries
from tests.llm.corpora import collect_column, documents, read_rows, write_corpus


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def assert_matches_reference_patterns(rows, docs):
    assert len(rows) == len(docs)
    for row, doc in zip(
        sorted(rows, key=lambda row: row["doc_id"]),
        sorted(docs, key=lambda doc: doc["doc_id"]),
    ):
        spans = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match[0])
        ]
        assert row["spans"].split(",")[: len(spans)] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_PATTERNS
        )


def test_rule_based_pii_matches_reference_patterns(report, corpus_dir):
    assert_matches_reference_patterns(
        report(queries.personal_data_spans, corpus_dir), read_rows(corpus_dir)
    )


def test_rule_based_pii_matches_reference_patterns_on_random_fragments(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@@..--++ ()_é😀",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "007",
        "1.2",
        "4111 1111",
        "11111111",
        "+49",
    ]
    docs = [
        {"doc_id": doc_id, "text": "".join(rng.choices(fragments, k=40))}
        for doc_id in range(3000)
    ]

    rows = (
        queries.personal_data_spans(spark, write_corpus(tmp_path, documents=docs))
        .toArrow()
        .to_pylist()
    )

    assert_matches_reference_patterns(rows, docs)
    assert all(
        any(row[f"n_{pii_type}"] for row in rows) for pii_type in REFERENCE_PII_PATTERNS
    )


def test_classifier_masks_additional_pii_and_ignores_lookalikes(spark):
    expected_masked = {
        "Write to Maria Schmidt today.": "Write to [PERSON] today.",
        "My name is Dr. Zorb Quuxley.": "My name is Dr. [PERSON].",
        "Call (415) 555-0132 now.": "Call [LOCAL_PHONE] now.",
        "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
        "IBAN DE89 3704 0044 0532 0130 00, please.": "IBAN [IBAN], please.",
        "Amex 3782 822463 10005 expired.": "Amex [SHORT_CARD] expired.",
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
        "Mail kim [at] example [dot] org.": "Mail [SPELLED_EMAIL].",
        "She lives at 12 Larch Street, upstairs.": "She lives at [STREET_ADDRESS], upstairs.",
        "From host 2001:db8::7334 again.": "From host [IPV6] again.",
        "😀 kim@10.0.0.1 or +1 (415) 555-0132": "😀 [EMAIL] or [PHONE]",
    }
    non_pii_texts = [
        "Under the General Public License in New York.",
        "Order 1234567890123 and invoice 415-555-0132 shipped on 2021-03-04.",
        "commit: 9f86d081884c7d659a2feaa0c55ad015",
        "Blue Whales sing. 0000 0000 0000 00 and 999.1.1.1 mean nothing.",
        "",
        None,
    ]
    docs = documents(spark, [*expected_masked, *non_pii_texts])

    result = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )

    assert collect_column(result, "masked_text") == [
        *expected_masked.values(),
        *non_pii_texts,
    ]


def test_handles_long_runs_of_digits_or_letters(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "0" * 9000 + "1.2.3.4",
    ]
    docs = documents(spark, texts)

    result = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )

    assert collect_column(result, "masked_text") == [*texts[:-1], "[IP]"]


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.9, 0.8, 0.72])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )

    estimates = personal_data.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )

    assert estimates == pytest.approx(reliabilities, abs=0.015)


def test_classifier_learns_weights_from_soft_labels():
    features = np.random.default_rng(2).integers(-1, 2, (200, 3)).astype(float)
    weights = np.array([2.0, -1.0, 0.0])
    targets = 1 / (1 + np.exp(-features @ weights))

    fitted_weights = personal_data.fit_logistic(
        features, targets, np.full(200, 1e9), np.ones(3)
    )

    assert fitted_weights == pytest.approx(weights, abs=1e-6)
