"""Predefined reports that apply each operator to a corpus directory, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from larderwatch.llm.span_labelers import PII_TYPES
from larderwatch.llm.tables import read_corpus_table
from larderwatch.llm.url_templates import ALLOW, BLOCK, UrlRule

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Flag documents in the fold held out from training. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics and whether it passes the length, repetition and line quality filters."""
    docs = _documents(spark, data_dir)
    cleaned = line_quality.clean_lines(
        line_quality.with_text_stats(docs), common=line_quality.find_common_lines(docs)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *(f"{reason}_lines" for reason in line_quality.REJECTION_REASONS),
        "lost_share",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and suffix tree models trained on 90% of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(0, 10)
    model = suffix_tree_model.fit_language_model(docs.filter(~held_out))
    return suffix_tree_model.score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("root_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 200-byte substrings, including first occurrences."""
    return repeated_passages.remove_repeats(
        _documents(spark, data_dir), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data as ``kind:start:end``, with counts and a digest of the kinds that are certain."""
    docs = _documents(spark, data_dir)
    rule_based_kinds = [kind.name for kind in PII_TYPES if kind.is_certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_based_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_based_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and score, using a model trained on labels from 75% of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard similarity threshold of 0.8."""
    return near_duplicates.near_duplicate_classes(_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return byte_bpe.encode_texts(
        _documents(spark, data_dir), Vocabulary.load(), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to its host's path templates.

    Templates are learned from page content: a page is labelled bad if its main text is rejected by line cleaning.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    cleaned = line_quality.clean_lines(main_text.extract_main_text(pages))
    labelled = cleaned.select(
        "url", F.when(F.col("html").isNotNull(), ~F.col("kept")).alias("is_bad")
    )
    templates = url_templates.learn_templates(labelled)
    classified = url_templates.classify_urls(
        pages.select("page_id", "url"), templates, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item within 10% edit distance, and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    results = decontamination.find_benchmark_items(
        _documents(spark, data_dir), benchmark
    )
    return results.select("doc_id", "contaminated", "matches")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
