"""Tests for language identification with bit-sliced Bloom filters."""

import zlib

import pyarrow as pa
import pytest

from larderwatch.llm import queries
from larderwatch.llm.language_id import (
    LanguageFilterConfig,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_column,
    documents,
    create_dataframe,
    generate_text,
    read_rows,
    write_corpus,
)


def make_labelled_documents(spark, pairs):
    return create_dataframe(
        spark, "documents", [{"text": text, "lang": lang} for text, lang in pairs]
    )


def test_predicts_known_language_unless_document_has_no_letters(report, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(corpus_dir)}
    languages = {doc["lang"] for doc in docs.values()} - {None}

    rows = report(queries.document_languages, corpus_dir)

    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        has_letter = any(map(str.isalpha, docs[row["doc_id"]]["text"] or ""))
        assert row["lang_pred"] in (languages if has_letter else {"und"})
        assert 0 <= row["score"] <= has_letter
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)


def test_held_out_accuracy_exceeds_threshold(report, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir)}
    rows = [
        row for row in report(queries.document_languages, sample_dir) if row["held_out"]
    ]

    assert sum(row["lang_pred"] == labels[row["doc_id"]] for row in rows) > 0.97 * len(
        rows
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    languages = [
        "fr" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en" for doc_id in range(12)
    ]
    docs = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 40, lang), "lang": lang}
        for doc_id, lang in enumerate(languages)
    ]

    assert set(
        collect_column(
            queries.document_languages(spark, write_corpus(tmp_path, documents=docs)),
            "lang_pred",
        )
    ) == {"en"}


def test_mislabelled_documents_do_not_contaminate_filters(spark):
    pairs = [
        (generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    filters = fit_language_filters(
        make_labelled_documents(
            spark, [*pairs, (generate_text("mislabelled", 300, "fr"), "en")]
        )
    )

    [[english, french, russian]] = filters.shares(
        pa.array([generate_text("new", 100, "fr")])
    )

    assert french > 0.9 and english < 0.1 and russian < 0.01


def test_corrects_for_false_positives_in_saturated_filters(spark):
    pairs = [(generate_text(1, 2000, "en"), "en"), (generate_text(2, 10, "fr"), "fr")]
    filters = fit_language_filters(
        make_labelled_documents(spark, pairs), LanguageFilterConfig(address_bits=12)
    )

    assert filters.false_positive_rates[0] > 0.3
    assert filters.shares(pa.array([generate_text(3, 3000, "ru")]))[0] == pytest.approx(
        [0, 0], abs=0.1
    )


def test_handles_multiple_bit_planes_and_tied_scores(spark):
    texts = {
        f"l{lang_index:02}": "".join(
            chr(0x4E00 + 10 * lang_index + offset) for offset in range(9)
        )
        for lang_index in range(20)
    }
    filters = fit_language_filters(
        make_labelled_documents(
            spark, [*zip(texts.values(), texts), (texts["l19"], "twin"), (None, "no")]
        )
    )

    assert collect_column(
        identify_languages(documents(spark, texts.values()), filters), "lang_pred"
    ) == list(texts)


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])

    assert collect_column(
        identify_languages(docs, fit_language_filters(docs)), "lang_pred"
    ) == ["und"]
