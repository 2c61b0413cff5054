"""Detect benchmark contamination in documents using approximate substring matching.

By the pigeonhole principle, if an item with at most k edits is split into k + 1 pieces, one piece must match exactly.
Documents are therefore searched for exact piece hits, and only the text around each hit is verified with Myers'
bit-parallel edit distance.

Most hits are false positives. The same principle applies to *groups* of adjacent pieces: some group has fewer errors
than pieces (Navarro and Baeza-Yates, 1999). A group fits in one machine word, so hits are first verified against their
groups in a vectorized pass, and only those that pass are verified against the full item. There are no false negatives.

Case, punctuation and spacing are ignored in both documents and benchmark items.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import arrays, frames
from larderwatch.operators.groups import union_all

_WORD_BITS = 64
# Groups are verified on character classes, which keeps their bitmask tables small and never overestimates a distance.
_N_CLASSES = 64
_HIT_BATCH_SIZE = 1 << 13
_MATCHES_TYPE = "array<struct<item_id: bigint, distance: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int64())])
)

BitVector = int | np.ndarray


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for approximate matching of benchmark items.

    Attributes:
        error_rate: maximum number of insertions, deletions and substitutions, as a fraction of the item's length.
        min_item_chars: minimum item length. Shorter items, such as "Yes.", occur by chance and are not evidence of
            contamination. They are skipped, and a warning reports the count.
        block_bytes: approximate maximum size of benchmark text per broadcast. Does not affect the result.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_bytes: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_chars < 1:
            raise ValueError(
                "error_rate must be from 0 to under 1, and min_item_chars at least 1"
            )


DEFAULT_MATCH_CONFIG = MatchConfig()


def myers_distances(
    eq_masks: Iterable[BitVector], pattern_length: BitVector, last_bit: BitVector
) -> Iterator[BitVector]:
    """Yield, for each text position, the minimum edit distance between a pattern and a substring ending there.

    ``eq_masks`` holds a bitmask of the matching pattern positions for each text character. Accepts Python integers
    for a single pattern of any length, or arrays of machine words for many short patterns (Myers, 1999).
    """
    full_mask = last_bit | (last_bit - 1)
    v_pos = full_mask
    v_neg = 0
    distance = pattern_length
    for eq_mask in eq_masks:
        x_vertical = eq_mask | v_neg
        x_horizontal = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = v_neg | ~(x_horizontal | v_pos)
        h_neg = v_pos & x_horizontal
        distance = distance + ((h_pos & last_bit) != 0) - ((h_neg & last_bit) != 0)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(x_vertical | h_pos)) & full_mask
        v_neg = h_pos & x_vertical
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    char_masks = defaultdict(int)
    for pos, char in enumerate(pattern):
        char_masks[char] |= 1 << pos
    distances = myers_distances(
        map(char_masks.__getitem__, text), len(pattern), 1 << (len(pattern) - 1)
    )
    return min(distances, default=len(pattern))


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


class _PieceIndex:
    """An Aho-Corasick index of item pieces, with bitmask tables for verifying their groups."""

    def __init__(self, items: list[str], edit_budgets: list[int]):
        postings = defaultdict(list)
        groups = []
        tables = []
        for idx, (item, max_edits) in enumerate(zip(items, edit_budgets)):
            offsets = [
                len(item) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            pieces_per_group = max(
                _WORD_BITS // math.ceil(len(item) / (max_edits + 1)), 1
            )
            for pieces in np.array_split(
                np.arange(max_edits + 1), math.ceil((max_edits + 1) / pieces_per_group)
            ):
                start = offsets[pieces[0]]
                for piece in pieces:
                    postings[item[offsets[piece] : offsets[piece + 1]]].append(
                        (len(groups), offsets[piece + 1] - 1 - start)
                    )
                pattern = item[start : offsets[pieces[-1] + 1]][:_WORD_BITS]
                table = [0] * _N_CLASSES
                for pos, char in enumerate(pattern):
                    table[ord(char) % _N_CLASSES] |= 1 << pos
                groups.append((idx, start, len(pattern), len(pieces) - 1))
                tables.append(np.array(table, np.uint64))

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self.automaton.add_word(piece, idx)
        self.automaton.make_automaton()
        self.n_uses = np.array(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.first_use = arrays.lengths_to_offsets(self.n_uses)
        self.use_group, self.use_end = np.concatenate(list(postings.values())).T
        self.group_item, self.group_start, self.group_length, self.group_budget = (
            np.array(groups).T
        )
        self.tables = np.concatenate(tables)

    def candidates(
        self, code_points: np.ndarray, text: str
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (piece end, item index, estimated item start) for each hit that passes group verification."""
        hits = self.automaton.iter(text)
        char_classes = (code_points % _N_CLASSES).astype(np.uint8)
        while hit_batch := list(islice(hits, _HIT_BATCH_SIZE)):
            ends, pieces = np.array(hit_batch).T
            for batch in arrays.batch_slices(self.n_uses[pieces], 2 * _HIT_BATCH_SIZE):
                counts = self.n_uses[pieces[batch]]
                posting = arrays.concat_ranges(self.first_use[pieces[batch]], counts)
                end = np.repeat(ends[batch], counts)
                group = self.use_group[posting]
                start = end - self.use_end[posting]
                candidate_hits = np.stack(
                    [end, self.group_item[group], start - self.group_start[group]],
                    axis=1,
                )
                yield from candidate_hits[
                    self._groups_match(char_classes, group, start)
                ].tolist()

    def _groups_match(
        self, char_classes: np.ndarray, group: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        length = self.group_length[group]
        max_edits = self.group_budget[group]
        table_offset = group * _N_CLASSES
        window_start = start - max_edits
        steps = range((length + 2 * max_edits).max())
        eq_masks = (
            self.tables[
                table_offset + char_classes.take(window_start + step, mode="clip")
            ]
            for step in steps
        )
        last_bit = np.uint64(1) << (length - 1).view(np.uint64)
        return (
            reduce(np.minimum, myers_distances(eq_masks, length, last_bit)) <= max_edits
        )


class ItemMatcher:
    """Matches a block of items against texts. Only the items are broadcast; each worker builds its index lazily."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        code_points, lengths = arrays.normalize_to_code_points(items["text"])
        text = _decode_code_points(code_points)
        offsets = arrays.lengths_to_offsets(lengths)
        normalized_items = (
            text[start:end].strip() for start, end in zip(offsets, offsets[1:])
        )
        self.ids_by_item: dict[str, set[int | None]] = defaultdict(set)
        self.n_skipped = 0
        for item_id, item in zip(items["item_id"].to_pylist(), normalized_items):
            if len(item) >= config.min_item_chars:
                self.ids_by_item[item].add(item_id)
            else:
                self.n_skipped += 1
        self.items = list(self.ids_by_item)
        self.budgets = [int(len(item) * config.error_rate) for item in self.items]

    @cached_property
    def _index(self) -> _PieceIndex:
        return _PieceIndex(self.items, self.budgets)

    def match(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the items that match within their edit budgets and their minimum edit distances."""
        code_points, lengths = arrays.normalize_to_code_points(texts)
        text = _decode_code_points(code_points)
        offsets = arrays.lengths_to_offsets(lengths)
        candidate_starts = defaultdict(set)
        for end, item_idx, start in (
            self._index.candidates(code_points, text) if self.items else ()
        ):
            candidate_starts[offsets.searchsorted(end, "right") - 1, item_idx].add(
                start
            )

        matches = [[] for _ in lengths]
        for (row, item_idx), starts in candidate_starts.items():
            pattern, max_edits = self.items[item_idx], self.budgets[item_idx]
            spans = []
            for start in sorted(starts):
                begin, end = max(start - max_edits, offsets[row]), min(
                    start + len(pattern) + max_edits, offsets[row + 1]
                )
                if spans and begin <= spans[-1][1]:
                    begin, _ = spans.pop()
                spans.append((begin, end))
            distance = min(
                substring_distance(pattern, text[begin:end]) for begin, end in spans
            )
            if distance <= max_edits:
                matches[row] += [
                    (item_id, distance) for item_id in self.ids_by_item[pattern]
                ]
        return pa.array(matches, _MATCHES_ARROW_TYPE)


def _build_matches_column(items: DataFrame, config: MatchConfig) -> tuple[Column, int]:
    """Return a column of each text's matches against ``items``, and the number of items skipped as too short."""
    matcher = ItemMatcher(items.toArrow(), config)
    broadcast_matcher = items.sparkSession.sparkContext.broadcast(matcher)
    return (
        frames.map_texts(
            lambda texts: broadcast_matcher.value.match(texts), _MATCHES_TYPE
        ),
        matcher.n_skipped,
    )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Add a sorted ``matches`` array of (``item_id``, ``distance``) and a ``contaminated`` flag to each document.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. If it fits in one block, the documents are scanned
    without a shuffle. Otherwise they are scanned once per block, and the matches are joined back to them.

    Null and empty texts never match, on either side. Duplicate items count once, items with the same text are all
    reported, and a null ``item_id`` is reported as null. Duplicate documents each get the same result.
    """
    items = benchmark_df.select(
        F.col("item_id").cast("bigint"), frames.text_or_empty().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(F.octet_length("text") + 8))).first()
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    if n_blocks <= 1:
        matches, n_skipped = _build_matches_column(items, config)
        docs_df = docs_df.withColumn("matches", matches)
    else:
        items = frames.checkpoint(items, "benchmark-items")
        match_dfs, n_skipped = [], 0
        for block in range(n_blocks):
            in_block = F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
            matches, n_block_skipped = _build_matches_column(
                items.filter(in_block), config
            )
            n_skipped += n_block_skipped
            block_df = docs_df.select(
                *frames.doc_key_columns(), matches.alias("matches")
            )
            match_dfs.append(
                frames.checkpoint(
                    block_df.withColumn("matches", F.explode("matches")),
                    "benchmark-matches",
                )
            )
        doc_matches_df = (
            union_all(match_dfs)
            .groupBy(*frames.DOC_KEY_COLUMNS)
            .agg(F.collect_set("matches").alias("matches"))
        )
        docs_df = frames.join_on_doc_key(docs_df, doc_matches_df, "matches")
    if n_skipped:
        message = f"benchmark items skipped for having under {config.min_item_chars} characters: {n_skipped}"
        warnings.warn(message, stacklevel=2)
    docs_df = docs_df.withColumn(
        "matches", F.sort_array(F.array_distinct(F.coalesce("matches", F.array())))
    )
    return docs_df.withColumn("contaminated", F.size("matches") > 0)
