"""Tests for the document-to-token-ID pipeline and operator handling of edge-case rows and columns."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larderwatch.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_quality,
    main_text,
    near_duplicates,
    personal_data,
    repeated_passages,
    suffix_tree_model,
    url_templates,
)
from larderwatch.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import documents, create_dataframe, generate_text, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.sessions import losing_shuffle_output

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row key count size node bucket bytes start digest chunks shape segment template host path rule verdict"
    " Matches kept score lang_score token_ids decoded removed_spans masked_text n_words clean_text"
).split()

OPERATORS = {
    "lines": lambda docs: line_quality.clean_lines(line_quality.with_text_stats(docs)),
    "scores": lambda docs: suffix_tree_model.score_texts(
        docs, suffix_tree_model.fit_language_model(docs)
    ),
    "repeats": repeated_passages.remove_repeats,
    "personal data": lambda docs: personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    ),
    "languages": lambda docs: language_id.identify_languages(
        docs, language_id.fit_language_filters(docs)
    ),
    "classes": near_duplicates.near_duplicate_classes,
    "tokens": lambda docs: byte_bpe.decode_ids(
        byte_bpe.encode_texts(docs, Vocabulary.load(), 99), Vocabulary.load()
    ),
    "urls": lambda pages: url_templates.classify_urls(
        pages, url_templates.learn_templates(pages)
    ),
    "items": lambda docs: decontamination.find_benchmark_items(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "main text": main_text.extract_main_text,
}


@pytest.fixture(scope="module")
def on_unruly_rows(spark, corpus_dirs):
    """Run each operator and stage on null IDs, duplicate rows and IDs, and conflicting columns; return futures by name."""
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (None, generate_text(4, 60)),
        (None, None),
        (2, ""),
    ]
    docs = create_dataframe(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in rows],
    )
    docs = docs.withColumns(
        {"html": F.col("text"), "url": F.col("source"), "is_bad": F.col("doc_id") > 1}
    )
    docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("mine"))
    )
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(lambda transform: transform(docs).toArrow(), operator)
            for name, operator in OPERATORS.items()
        }
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            futures[name] = pool.submit(
                lambda transform: transform(spark, docs, corpus_dirs["odd"]).toArrow(),
                stage,
            )
    return futures


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_handles_conflicting_columns(
    on_unruly_rows, name
):
    result = on_unruly_rows[name].result()

    assert len(result) == 6
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    if name not in ("scores", "classes"):
        assert {
            value
            for column in ("odd.name", "doc", "key")
            for value in result[column].to_pylist()
        } == {"mine"}


def test_stages_handle_edge_case_rows_and_return_document_columns(on_unruly_rows):
    *cleaned, tokens = (
        on_unruly_rows[name].result() for name, _ in corpus_pipeline.PIPELINE_STAGES
    )

    assert [len(result) for result in (*cleaned, tokens)] == [4, 4, 6, 6, 6]
    assert {tuple(result.column_names) for result in cleaned} == {
        corpus_pipeline.COLUMNS
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(10)}
    texts = {
        **clean_texts,
        10: "12345 67890",
        11: generate_text(11, 100, "ru"),
        12: clean_texts[0],
        13: f"{clean_texts[1]} thing",
        14: f"{generate_text(14, 50)} {benchmark_text.replace('e', 'a', 2)}",
        15: f"{generate_text(15, 50)} kim@example.org",
    }
    docs = [
        {"doc_id": n, "text": text, "lang": None if n in (9, 11) else "en"}
        for n, text in texts.items()
    ]
    input_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    result = corpus_pipeline.run(spark, input_dir).toArrow()

    decoded = (
        Vocabulary.load().decode(result["token_ids"].combine_chunks()).cast(pa.string())
    )
    assert dict(
        zip(result["doc_id"].to_pylist(), decoded.to_pylist())
    ) == clean_texts | {15: f"{generate_text(15, 50)} [EMAIL]"}
    assert set(result["lang"].to_pylist()) == {"en"}


def test_pipeline_output_round_trips_through_tokenizer(report, corpus_dir):
    assert all(
        row["round_trips"] and row["n_tokens"] > 0
        for row in report(corpus_pipeline.run, corpus_dir)
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    docs = documents(
        spark,
        [generate_text(seed % 40, 60) + generate_text(seed, 3) for seed in range(200)],
    )
    expected = repeated_passages.remove_repeats(docs).toArrow()

    with losing_shuffle_output(spark):
        assert_same_rows(repeated_passages.remove_repeats(docs), expected)
