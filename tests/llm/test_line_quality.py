"""Tests for line filtering rules, document quality filtering and text statistics."""

import pytest
from pyspark.sql import functions as F

from larderwatch.llm import line_quality, queries
from tests.llm.corpora import (
    collect_column,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.llm.statements import run_duckdb_query
from tests.support.compare import assert_same_rows, select_fields
from tests.support.sessions import as_if_large


def test_text_stats_match_reference_sql(report, corpus_dir):
    rows = report(queries.document_quality, corpus_dir)

    stats = select_fields(
        rows,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(stats, run_duckdb_query("text_figures", corpus_dir))
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["lost_share"] <= 0.5)


def test_filter_decisions_match_quality_labels(report, sample_dir):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in report(queries.document_quality, sample_dir)
        if row["n_words"] >= 50
    ]

    def retention_rate(label):
        kept_flags = [
            row["kept"] for row in rows if quality_labels.get(row["doc_id"]) == label
        ]
        return sum(kept_flags) / len(kept_flags)

    assert retention_rate(1) > 0.98
    assert retention_rate(0) < 0.1


def test_each_rule_reports_its_rejection_reason(spark):
    expected_reasons = {
        "A plain sentence.": None,
        "She said “stop!”  ": None,
        "これは文です。": None,
        "Up 5% & more.": None,
        generate_text(1, 60) + " and an unfinished one": None,
        generate_text(2, 60) + " Their privacy policy was thin.": None,
        "Home | News | Contact.": "navigation",
        "» Read more": "navigation",
        "This site uses cookies.": "boilerplate",
        "Seen everywhere.": "boilerplate",
        "A heading": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "word " * 60: "punctuation",
    }
    reason_col = line_quality.line_rejection_reason(
        F.col("text"), boilerplate=["Seen everywhere."]
    )

    assert collect_column(
        documents(spark, expected_reasons).withColumn("fault", reason_col), "fault"
    ) == list(expected_reasons.values())


def test_rejects_documents_that_lose_more_than_half_their_text(spark):
    texts = [
        "Good one.\nbad thing",
        "Good one.\nbad things",
        "Twice.\n\n \nTwice.\nOther.",
        None,
        "",
        " \n",
    ]

    cleaned = (
        line_quality.clean_lines(documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )

    assert cleaned["clean_text"] == [
        "Good one.",
        "Good one.",
        "Twice.\nOther.",
        "",
        "",
        "",
    ]
    assert cleaned["lost_share"] == pytest.approx([1 / 2, 10 / 19, 1 / 3, 1, 1, 1])
    assert cleaned["kept"] == [True, False, True, False, False, False]


def test_common_lines_are_counted_over_distinct_texts(spark):
    texts = [f"Text number {i}.\nVisit our shop." for i in range(12)] + [
        "Copied a lot."
    ] * 40

    assert line_quality.find_common_lines(documents(spark, texts)).collect() == [
        ("Visit our shop.",)
    ]


def test_boilerplate_threshold_is_ten_texts_regardless_of_common_line_count(
    spark, tmp_path
):
    footers = [
        "\n".join(f"Footer {line} of site {site}." for line in range(50))
        for site in range(50)
    ]
    docs = [
        {"doc_id": doc_id, "text": f"Text number {doc_id}.\n{footers[doc_id // 10]}"}
        for doc_id in range(499)
    ]

    quality_rows = (
        queries.document_quality(spark, write_corpus(tmp_path, documents=docs))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.boilerplate_lines for row in quality_rows] == [50] * 490 + [0] * 9


def test_boilerplate_dataframe_and_list_give_same_result(spark, table):
    lines = ["Visit our shop.", "A heading", "Home", "This site uses cookies."]
    mixed_text = "\n".join(
        ["Own.", *lines, "Visit our shop.", "Own.", "no end", "Last."]
    )
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (1, "Other."),
        (None, mixed_text),
        (2, None),
        *((n, lines[0]) for n in range(3, 30)),
    ]
    docs = table("doc_id text", rows)

    with as_if_large(spark):
        cleaned = line_quality.clean_lines(
            docs, common=table("line", [(line,) for line in lines])
        )
        assert_same_rows(
            cleaned, line_quality.clean_lines(docs, boilerplate=lines).toArrow()
        )
