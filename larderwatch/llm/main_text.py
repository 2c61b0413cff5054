"""Main text extraction from web pages using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density. Short blocks
carry too little signal for that, so the second pass labels them from their nearest good or bad neighbours.

Markup is used where available. Menus, adverts, comments and similar regions are bad regardless of their text. If
the markup identifies the article, its boundaries count as good neighbours. This preserves short blocks at the start
and end of the article, as well as articles made up entirely of short blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from larderwatch.llm.frames import map_texts
from larderwatch.llm.page_blocks import Block, Region, extract_blocks

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their"
    " they this to was we were which will with would you"
    " au aux avec ce dans de des du elle en est et il la le les ne nous ou par pas pour que qui se sont sur un une à"
    " als auch auf das dem den der die ein eine er es für im ist mit nicht sich sie und von wir zu"
    " al como con del el las lo los más no para por su una y".split()
)


class Label(Enum):
    """A block's classification. ``NEARLY_GOOD`` needs one good neighbour to become good, and ``UNCLEAR`` needs two."""

    GOOD = "good"
    NEARLY_GOOD = "nearly good"
    UNCLEAR = "unclear"
    BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification and article detection.

    Attributes:
        short_chars: shorter blocks are never classified by stop-word density.
        long_chars: the minimum length for a block to be good regardless of its neighbours.
        min_stop_density: the minimum fraction of ``stop_words`` for a block to count as prose.
        max_link_density: the fraction of link text above which a block is bad.
        max_article_link_density: the equivalent limit for blocks inside the article.
        min_marked_share: the fraction of a page's candidate text a marked-up region must exceed to be the article.
        min_sibling_share: the equivalent threshold for a run of similar sibling blocks.
    """

    short_chars: int = 70
    long_chars: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_article_link_density: float = 0.75
    min_marked_share: float = 0.25
    min_sibling_share: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = BlockRules()


def classify_block(
    block: Block, rules: BlockRules = DEFAULT_RULES, in_article: bool = False
) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    if block.region in (Region.FORM, Region.FURNITURE):
        return Label.BAD
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return Label.UNCLEAR if in_article and block.is_heading else Label.BAD
    if not in_article and len(block.text) < rules.long_chars and "©" in block.text:
        return Label.BAD
    if len(block.text) < rules.short_chars:
        return Label.UNCLEAR
    words = block.text.lower().split()
    if sum(map(rules.stop_words.__contains__, words)) < rules.min_stop_density * len(
        words
    ):
        return Label.UNCLEAR
    return Label.GOOD if len(block.text) >= rules.long_chars else Label.NEARLY_GOOD


def _follows_good_block(labels: Iterable[Label], boundary_is_good: bool) -> list[bool]:
    """For each block, return whether the nearest ``GOOD`` or ``BAD`` label at or before it is ``GOOD``."""
    is_good_by_label = {Label.GOOD: True, Label.BAD: False}
    return list(
        accumulate(
            labels,
            lambda prev, label: is_good_by_label.get(label, prev),
            initial=boundary_is_good,
        )
    )[1:]


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], in_article: bool = False
) -> list[bool]:
    """Return whether each block is good given its neighbours (second pass).

    The blocks must be consecutive and either all inside or all outside the article. Inside it, one good neighbour
    is always enough. A heading only needs the following neighbour to be good.
    """
    good_before = _follows_good_block(labels, in_article)
    good_after = _follows_good_block(labels[::-1], in_article)[::-1]
    return [
        (
            (prev_good or next_good)
            if in_article or label is Label.NEARLY_GOOD
            else next_good and (prev_good or block.is_heading)
        )
        for block, label, prev_good, next_good in zip(
            blocks, labels, good_before, good_after
        )
    ]


def _find_main_sibling_range(blocks: Sequence[Block], labels: Sequence[Label]) -> range:
    """Return the index range spanning the same-path siblings with the most text and any good blocks on that path."""
    char_counts = Counter()
    for block, label in zip(blocks, labels):
        char_counts[block.path, block.parent] += len(block.text) * (
            label is not Label.BAD
        )
    path, parent = max(char_counts, key=char_counts.get, default=(0, 0))
    indices = [
        idx
        for idx, (block, label) in enumerate(zip(blocks, labels))
        if parent
        and (block.parent == parent and block.is_heading or block.path == path)
        if block.parent == parent or label is Label.GOOD
    ]
    return range(min(indices, default=0), max(indices, default=-1) + 1)


def _find_article_blocks(
    blocks: Sequence[Block], labels: Sequence[Label], rules: BlockRules
) -> set[int]:
    """Return the indices of the article's blocks, using the most specific markup that covers enough of the text."""

    def find_region_indices(*regions: Region) -> set[int]:
        return {idx for idx, block in enumerate(blocks) if block.region in regions}

    def count_non_link_chars(indices: Iterable[int]) -> float:
        return sum(
            len(blocks[idx].text) * (1 - blocks[idx].link_density) for idx in indices
        )

    main_indices = find_region_indices(Region.ARTICLE, Region.MAIN)
    unmarked_indices = find_region_indices(Region.UNMARKED)
    good_indices = {idx for idx, label in enumerate(labels) if label is Label.GOOD}
    for indices, enclosing_indices, min_share in (
        (find_region_indices(Region.ARTICLE), main_indices, rules.min_marked_share),
        (main_indices, main_indices, rules.min_marked_share),
        (
            unmarked_indices.intersection(_find_main_sibling_range(blocks, labels)),
            unmarked_indices,
            rules.min_sibling_share,
        ),
    ):
        if count_non_link_chars(indices) > min_share * count_non_link_chars(
            indices | good_indices
        ):
            title_idx = min(indices) - 1
            return (
                indices | {title_idx}
                if title_idx in enclosing_indices and blocks[title_idx].is_heading
                else indices
            )
    return set()


def extract_page_text(html: str, rules: BlockRules = DEFAULT_RULES) -> str:
    """Return the text of a page's good blocks, separated by blank lines."""
    blocks = extract_blocks(html)
    labels = [classify_block(block, rules) for block in blocks]
    article_indices = _find_article_blocks(blocks, labels, rules)
    article_mask = [idx in article_indices for idx in range(len(blocks))]
    if article_indices:
        labels = [
            (
                Label.BAD
                if not in_article
                else (
                    classify_block(block, rules, in_article)
                    if label is Label.BAD
                    else label
                )
            )
            for block, label, in_article in zip(blocks, labels, article_mask)
        ]
    elif Label.GOOD not in labels:
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]

    paragraphs = []
    for in_article, run in groupby(
        zip(blocks, labels, article_mask), key=lambda item: item[-1]
    ):
        run_blocks, run_labels, _ = zip(*run)
        paragraphs += [
            block.text
            for block, is_good in zip(
                run_blocks, classify_by_context(run_blocks, run_labels, in_article)
            )
            if is_good
        ]
    return "\n\n".join(paragraphs)


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``.

    The text is empty if the page is null or has no main text. Rows are processed independently, including
    duplicates, and no shuffle is required.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in pages.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", name="html"))
