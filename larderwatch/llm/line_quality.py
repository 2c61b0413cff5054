"""Line-level quality filtering: remove lines that fail the rules and reject documents that lose too much text.

The rules are column expressions over each document's array of lines. Corpus-specific boilerplate grows with the
corpus, so it stays in a DataFrame. It is joined last, so the join only shuffles texts if the output includes them.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import arrays, frames
from larderwatch.llm.frames import (
    checkpoint,
    map_texts,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from larderwatch.operators.joins import skew_safe_join

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = b"#*$%&|<>"

_SENTENCE_END = r"[.!?…。！？؟।][\"'”’»)\]]*+"
_NOISE = r"[!#*$%&<>{}^~=_\\]"
_MENU_SEPARATOR = r"[|»›·•>]"
# Common link and button labels, matched against the whole line.
_MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share this",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)
# Phrases found in legal and technical notices.
_NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "our newsletter",
    "lorem ipsum",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "©",
)
REJECTION_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Thresholds for line-level filtering.

    Attributes:
        short_line_chars: longer lines are paragraphs, which are never boilerplate and may end mid-sentence.
        max_noise_share: the maximum fraction of symbols such as ``#``, ``!`` or ``{`` in a line with three or more.
        menu_entry_chars: a line with two or more separators is a menu if it has at least one per this many characters.
        max_loss: the maximum fraction of characters a document can lose without being rejected.
    """

    short_line_chars: int = 200
    max_noise_share: float = 0.1
    menu_entry_chars: int = 25
    max_loss: float = 0.5


DEFAULT_RULES = LineRules()


def _non_blank_lines() -> Column:
    return F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )


def _short_lines(rules: LineRules) -> Column:
    return F.filter(
        _non_blank_lines(), lambda line: F.length(line) <= rules.short_line_chars
    )


def find_common_lines(
    docs: DataFrame, rules: LineRules = DEFAULT_RULES, min_texts: int = 10
) -> DataFrame:
    """Find corpus-specific boilerplate: every short ``line`` that occurs in at least ``min_texts`` distinct texts.

    Duplicate texts count once. The threshold does not scale with corpus size.
    """
    doc_lines = docs.select(
        F.xxhash64("text").alias("text"), _short_lines(rules).alias("lines")
    )
    doc_lines = (
        doc_lines.select("text", F.explode_outer("lines").alias("line"))
        .dropna(subset="line")
        .distinct()
    )
    return checkpoint(
        doc_lines.groupBy("line")
        .count()
        .where(F.col("count") >= min_texts)
        .select("line"),
        "common-lines",
    )


def _with_common_lines(
    docs: DataFrame,
    source: DataFrame,
    common: DataFrame,
    rules: LineRules,
    output_col: str,
) -> DataFrame:
    """Add an array of every occurrence of a ``common`` line per document. ``docs`` must derive from ``source``."""
    doc_lines = source.select(
        *frames.doc_key_columns(), _short_lines(rules).alias("lines")
    )
    doc_lines = doc_lines.select(
        *frames.DOC_KEY_COLUMNS, F.posexplode_outer("lines").alias("place", "line")
    ).dropna(subset="line")
    doc_lines = skew_safe_join(
        doc_lines, common.select("line"), on=["line"], how="left_semi"
    )
    matches = doc_lines.groupBy(*frames.DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("place", "line"))["line"].alias(output_col)
    )
    return frames.join_on_doc_key(
        docs, checkpoint(matches, "line-uses"), output_col
    ).withColumn(output_col, F.coalesce(output_col, F.array()))


def line_rejection_reason(
    line: Column, rules: LineRules = DEFAULT_RULES, boilerplate: Collection[str] = ()
) -> Column:
    """Return the first of the ``REJECTION_REASONS`` that applies to a line, or null if it passes."""
    length = F.length(line)
    is_short = length <= rules.short_line_chars

    is_menu = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) >= F.greatest(
        F.lit(2), length / rules.menu_entry_chars
    )
    is_menu_entry = is_short & line.rlike(
        rf"(?iU)\A\W*+(?:{'|'.join(_MENU_ENTRIES)})\W*+\z"
    )
    is_notice = is_short & (
        line.isin(*boilerplate) | F.lower(line).rlike("|".join(_NOTICE_PHRASES))
    )
    has_sentence = F.when(is_short, line.rlike(rf"{_SENTENCE_END}\s*+\z")).otherwise(
        line.rlike(_SENTENCE_END)
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) > F.greatest(
        F.lit(2), length * rules.max_noise_share
    )
    return (
        F.when(is_menu | is_menu_entry, "navigation")
        .when(is_notice, "boilerplate")
        .when(~has_sentence | is_noisy, "punctuation")
    )


def clean_lines(
    docs: DataFrame,
    rules: LineRules = DEFAULT_RULES,
    boilerplate: Collection[str] = (),
    common: DataFrame | None = None,
) -> DataFrame:
    """Remove rejected, blank and duplicate lines from each document.

    Short lines also count as boilerplate if they are in ``boilerplate`` or in the ``common`` DataFrame (see
    :func:`find_common_lines`). ``common`` can be any size, and using it requires a ``doc_id`` column in ``docs``.

    Adds ``clean_text``, a line count per rejection reason (``navigation_lines`` etc.), ``lost_share`` (the fraction
    of characters in non-blank lines that was removed) and a ``kept`` flag. Null, empty and blank texts have a
    ``lost_share`` of 1. Rows are evaluated independently, including duplicates. A loss of exactly ``max_loss`` passes.
    """
    classified_col, valid_col, total_chars_col, valid_chars_col, common_col = (
        temp_column_name() for _ in range(5)
    )

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"),
            line_rejection_reason(line, rules, boilerplate).alias("fault"),
        )

    def filter_by_reason(reason: str | None) -> Column:
        return F.filter(classified_col, lambda line: line["fault"].eqNullSafe(reason))[
            "line"
        ]

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    cleaned_docs = (
        docs.withColumn(classified_col, F.transform(_non_blank_lines(), classify_line))
        .withColumn(valid_col, F.array_distinct(filter_by_reason(None)))
        .withColumn("clean_text", F.array_join(valid_col, "\n"))
        .withColumns(
            {
                f"{reason}_lines": F.size(filter_by_reason(reason)).cast("bigint")
                for reason in REJECTION_REASONS
            }
        )
        .withColumns(
            {
                total_chars_col: count_chars(F.col(classified_col)["line"]),
                valid_chars_col: count_chars(F.col(valid_col)),
            }
        )
    )
    if common is not None:
        # Reclassify common lines as boilerplate unless they were already rejected as navigation or boilerplate.
        removed_lines = filter_by_reason(None)
        n_unpunctuated = F.size(filter_by_reason("punctuation"))
        corrections = {
            "clean_text": F.array_join(F.array_except(valid_col, removed_lines), "\n"),
            "boilerplate_lines": F.col("boilerplate_lines")
            + F.size(removed_lines)
            + n_unpunctuated,
            "punctuation_lines": F.col("punctuation_lines") - n_unpunctuated,
            valid_chars_col: F.col(valid_chars_col)
            - count_chars(F.array_distinct(removed_lines)),
        }
        cleaned_docs = _with_common_lines(cleaned_docs, docs, common, rules, common_col)
        cleaned_docs = cleaned_docs.withColumn(
            classified_col, F.transform(common_col, classify_line)
        ).withColumns(corrections)
    return (
        cleaned_docs.withColumn(
            "lost_share",
            F.coalesce(
                F.try_divide(
                    F.col(total_chars_col) - F.col(valid_chars_col), total_chars_col
                ),
                F.lit(1.0),
            ),
        )
        .withColumn("kept", F.col("lost_share") <= rules.max_loss)
        .drop(classified_col, valid_col, total_chars_col, valid_chars_col, common_col)
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.get_string_buffers(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    words, n_words = arrays.hash_words(texts)
    trigrams, n_trigrams = arrays.hash_windows(words, n_words, 3)
    is_repeated = (
        pd.Series(trigrams + arrays.lengths_to_segment_ids(n_trigrams).view(np.uint64))
        .duplicated(keep=False)
        .to_numpy()
    )
    repeat_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words)[:-1], n_trigrams
    )[is_repeated]
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return arrays.to_struct_array(
        n_words=n_words,
        word_chars=pc.utf8_length(texts).to_numpy()
        - count_per_text(arrays.is_whitespace(data)),
        n_symbols=count_per_text(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        n_repeat_words=arrays.segment_sums(in_repeated_trigram, n_words),
    )


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add statistics for the full, uncleaned text. All are 0 for null or empty texts.

    The columns are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (such as ``#`` or ``|``),
    ``n_repeat_words`` (words in repeated trigrams) and ``n_dup_lines`` (non-blank lines equal to an earlier line).
    """
    word_stats = map_texts(
        _compute_word_stats,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint",
    )
    n_dup_lines = F.size(_non_blank_lines()) - F.size(
        F.array_distinct(_non_blank_lines())
    )
    return with_struct_fields(docs, word_stats).withColumn(
        "n_dup_lines", n_dup_lines.cast("bigint")
    )
