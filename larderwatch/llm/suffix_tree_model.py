"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves as the
start-of-text token in contexts. Words and n-grams are keyed by 64-bit hashes.

The root distribution covers the full training vocabulary, and deeper contexts are built from every n-gram that
occurs at least ``min_count`` times. Both grow with the corpus, so counting, pruning and smoothing run on DataFrames.

A text's log probability is a sum over its n-grams: each retained context contributes its backoff weight, and each
entry contributes its gain over backing off. This allows the tree to be split: the frequent part is broadcast, and
the score deltas of rare n-grams are joined in afterwards. Lookup keys are deduplicated within each block of texts,
so an n-gram that is common in the scored texts does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larderwatch.execution import scratch_scope
from larderwatch.llm import arrays, buckets
from larderwatch.llm.frames import (
    checkpoint,
    map_batches,
    text_or_empty,
    text_batch_slices,
)
from larderwatch.llm.key_filter import (
    BloomFilter,
    build_bloom_filter,
    build_bloom_filter_from_packed,
)
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join

_END, _UNKNOWN = 0, -1
# N-grams are shuffled as packed arrays. This is the approximate maximum number of keys per bucket.
_KEYS_PER_BUCKET = 1 << 19
_BUCKETS_PER_PARTITION = 4
# Maximum number of rare n-gram records packed into one row of a bucket.
_RECORDS_PER_ROW = 1 << 12
# Inputs with more tokens are scored in parts, so only one part's lookups and shuffle data are on disk at a time.
_TOKENS_PER_JOIN = 1 << 22
_MAX_JOINS = 4
# Approximate size of a word plus a space. Only used to choose the number of parts.
_BYTES_PER_TOKEN = 7
# Rare n-gram lookups are batched over text blocks of this size.
_BLOCK_BYTES = 1 << 23
_WORD_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<u4")])
_NGRAM_COUNT_DTYPE = np.dtype([("context", "<i8"), ("suffix", "<i8"), ("count", "<u4")])
_SCORE_DELTA_DTYPE = np.dtype(
    [("n_known", "u1"), ("root_score", "<f8"), ("score", "<f8")]
)
_RARE_NGRAM_DTYPE = np.dtype([("key", "<i8"), *_SCORE_DELTA_DTYPE.descr])
_KEY, _PLACE = np.dtype("<i8"), np.dtype("<u4")
_NGRAMS_SCHEMA = "key bigint, context bigint, suffix bigint, count bigint"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, root_score double, score double"
_BLOCKS_SCHEMA = (
    f"{_SCORES_SCHEMA}, places binary, bucket bigint, records binary, block bigint"
)
_LOOKUP_RESULTS_SCHEMA = "block bigint, bucket bigint, additions binary"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and smoothing a suffix tree.

    Attributes:
        max_depth: maximum context length in words.
        broadcast_share: minimum relative frequency for an n-gram to be broadcast rather than joined.
            At most ``1 / broadcast_share`` n-grams are broadcast per depth. Does not affect the result.
        min_count: minimum count for an n-gram to be considered, regardless of corpus size.
        penalty: multiplier on the divergence needed to retain a context. 1 gives the Bayesian information criterion.
        added_count: additive smoothing pseudocount for every word at the root, including the unknown word.
        discount: absolute discount on each count in a context, redistributed by the lower-order distribution.
        prior_weight: additional pseudo-observations, also allocated by the lower-order distribution.
    """

    max_depth: int = 4
    broadcast_share: float = 1e-6
    min_count: int = 3
    penalty: float = 1.0
    added_count: float = 0.1
    discount: float = 0.75
    prior_weight: float = 4.0


DEFAULT_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class TreeLevel:
    """The frequent retained contexts at one depth of the tree.

    ``contexts`` holds the context keys and ``entries`` the (context, next word) keys. Each entry stores its own log
    probability. All other words use the lower-order log probability plus ``log_backoff``.
    """

    contexts: pd.Index
    log_backoff: np.ndarray
    entries: pd.Index
    log_probability: np.ndarray

    @cached_property
    def _endings(self) -> np.ndarray:
        """Bitmap of the context keys' low bits, which rejects most non-matching keys faster than an index lookup."""
        bitmap = np.zeros(8 << len(self.contexts).bit_length(), bool)
        bitmap[self.contexts.to_numpy() & (len(bitmap) - 1)] = True
        return bitmap

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the keys that match a context, and the indices of those contexts."""
        positions = np.flatnonzero(self._endings.take(keys & (len(self._endings) - 1)))
        context_indices = self.contexts.get_indexer(keys[positions])
        return positions[context_indices >= 0], context_indices[context_indices >= 0]


@dataclass(frozen=True)
class SuffixTree:
    """The frequent ``words``, their root log probabilities (unknown word last), and the deeper tree levels."""

    words: pd.Index
    log_root: np.ndarray
    depths: Sequence[TreeLevel]

    def log_probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each token's log probability under its longest matching context. Rare words have ID -1."""
        log_probs = self.log_root[word_ids]
        keys = np.full(len(word_ids), _UNKNOWN, np.int64)
        keys[word_ids >= 0] = self.words.to_numpy()[word_ids[word_ids >= 0]]
        for level in self.depths:
            (positions, context_indices), keys = level.find(
                np.roll(keys, 1)
            ), _extend_ngram_keys(keys)
            entry_indices = level.entries.get_indexer(keys[positions])
            log_probs[positions] += level.log_backoff[context_indices]
            log_probs[positions[entry_indices >= 0]] = level.log_probability[
                entry_indices[entry_indices >= 0]
            ]
        return log_probs

    def score(self, texts: pa.Array, rare: BloomFilter) -> pa.RecordBatch:
        """Score texts using only frequent n-grams, and list the n-gram keys that pass the ``rare`` Bloom filter."""
        tokens, n_tokens = _tokenize(texts)
        word_ids = self.words.get_indexer(tokens)
        keys_by_order = [tokens]
        for _ in self.depths:
            keys_by_order.append(_extend_ngram_keys(keys_by_order[-1]))
        candidates = np.flatnonzero(
            np.stack([rare.may_have(keys) for keys in keys_by_order], axis=1)
        )
        n_candidates = np.diff(
            candidates.searchsorted(
                arrays.lengths_to_offsets(n_tokens) * len(keys_by_order)
            )
        )
        columns = {
            "n_tokens": n_tokens,
            "n_known": arrays.segment_sums(word_ids >= 0, n_tokens),
            "root_score": arrays.segment_sums(self.log_root[word_ids], n_tokens),
            "score": arrays.segment_sums(self.log_probabilities(word_ids), n_tokens),
            "rare_keys": arrays.to_list_array(
                np.stack(keys_by_order, axis=1).take(candidates), n_candidates
            ),
        }
        return pa.record_batch(columns)


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree of frequent n-grams and a lookup table of ``rare`` n-grams.

    The table maps each key to its per-occurrence deltas for ``n_known``, ``root_score`` and ``score``, packed into
    ``n_buckets`` buckets. Each key has one record, and rows within a ``bucket`` cover disjoint key ranges.
    """

    tree: SuffixTree
    rare: DataFrame
    n_buckets: int
    train_tokens: int
    settings: TreeSettings


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key from its context key (last word dropped) and suffix key (first word dropped)."""
    return arrays.mix64(
        (context.view(np.uint64) + 2) * arrays.GOLDEN_GAMMA + suffix.view(np.uint64)
    ).view(np.int64)


def _extend_ngram_keys(keys: np.ndarray) -> np.ndarray:
    """Extend the n-gram ending at each token one word to the left and return the new keys."""
    return _key(np.roll(keys, 1), keys)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, counts = arrays.hash_words(pc.ascii_lower(texts))
    return np.insert(word_hashes.view(np.int64), np.cumsum(counts), _END), counts + 1


def _find_candidate_ngrams(
    tokens: np.ndarray, depth: int, lower_order_filter: BloomFilter
) -> np.ndarray:
    """Return the (``depth`` + 1)-grams within each text whose context and suffix both pass ``lower_order_filter``."""
    keys = tokens
    within_text = np.ones(len(tokens), bool)
    is_word = tokens != _END
    for lag in range(1, depth):
        keys = _extend_ngram_keys(keys)
        within_text = within_text & np.roll(is_word, lag)
    passes_filter = lower_order_filter.may_have(keys)
    ends = np.flatnonzero(within_text & passes_filter & np.roll(passes_filter, 1))
    candidates = np.empty(len(ends), _NGRAM_COUNT_DTYPE)
    candidates["context"], candidates["suffix"], candidates["count"] = (
        keys[ends - 1],
        keys[ends],
        1,
    )
    return candidates


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _tokenize(batch[0][chunk])[0]
        for batch in batches
        for chunk in text_batch_slices(batch[0])
    )


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the sort indices, and each group's start offset in the sorted order."""
    keys, order = buckets.sort_keys_with_indices(keys)
    group_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return keys[group_starts], order, group_starts


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    distinct_keys, order, group_starts = _sort_and_group_keys(keys)
    key_indices = np.zeros(len(keys), _PLACE)
    key_indices[group_starts[1:]] = 1
    key_indices[order] = np.cumsum(key_indices, dtype=_PLACE)
    return distinct_keys, key_indices


def _sum_counts_by_key(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys, one representative record per key, and the total count per key."""
    keys, order, group_starts = _sort_and_group_keys(
        _key(records["context"], records["suffix"])
    )
    return (
        keys,
        records.take(order[group_starts]),
        np.add.reduceat(records["count"][order], group_starts, dtype=np.int64),
    )


def _count_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return the ``count`` per word ``key``, pre-aggregating packed arrays before the final Spark aggregation."""

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in buckets.coalesce_arrays(_iter_token_chunks(batches)):
            keys, counts = np.unique(tokens, return_counts=True)
            yield buckets.pack_by_bucket(
                keys, np.rec.fromarrays([keys, counts], _WORD_COUNT_DTYPE), n_buckets
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in buckets.coalesce_arrays(
            buckets.unpack_records(batch["records"], _WORD_COUNT_DTYPE)[0]
            for batch in batches
        ):
            keys, order, group_starts = _sort_and_group_keys(records["key"])
            counts = np.add.reduceat(
                records["count"][order], group_starts, dtype=np.int64
            )
            yield from pa.table({"key": keys, "count": counts}).to_batches(1 << 16)

    bucketed = (
        map_batches(texts, pack_partial_counts, buckets.PACKED_TYPE)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    partial_counts = map_batches(bucketed, merge_counts, "key bigint, count bigint")
    return checkpoint(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "vocabulary"
    )


def _count_ngrams(
    texts: DataFrame, lower_order: DataFrame, depth: int, n_buckets: int, min_count: int
) -> DataFrame:
    """Count the (``depth`` + 1)-grams that reach ``min_count``, prefiltered by the ``lower_order`` n-grams that do."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(lower_order)
    )

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in buckets.coalesce_arrays(
            _find_candidate_ngrams(tokens, depth, bloom_filter.value)
            for tokens in _iter_token_chunks(batches)
        ):
            keys, records, counts = _sum_counts_by_key(candidates)
            records["count"] = counts
            yield buckets.pack_by_bucket(keys, records, n_buckets)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys, records, counts = _sum_counts_by_key(
            buckets.unpack_records(bucket["records"], _NGRAM_COUNT_DTYPE)[0]
        )
        columns = {
            "key": keys,
            "context": records["context"],
            "suffix": records["suffix"],
            "count": counts,
        }
        retained_indices = np.flatnonzero(counts >= min_count)
        return pa.table(
            {name: values[retained_indices] for name, values in columns.items()}
        )

    bucketed = map_batches(texts, pack_partial_counts, buckets.PACKED_TYPE).groupBy(
        "bucket"
    )
    ngram_counts = checkpoint(
        bucketed.applyInArrow(merge_counts, _NGRAMS_SCHEMA), "sequences"
    )
    bloom_filter.destroy()
    return ngram_counts


def _prune_and_smooth(
    lower_order: DataFrame,
    higher_order: DataFrame,
    entry_cost: float,
    how: TreeSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``lower_order`` n-grams retained as contexts and the ``probability`` of each ``higher_order`` n-gram.

    The higher-order n-grams are the contexts' entries. Words without an entry are pooled into one extra outcome.
    A context is retained if its count times its Kullback-Leibler divergence exceeds ``entry_cost`` per entry.
    Retained contexts get a ``backoff`` factor, and their entries a log ``gain`` over backing off (null for the rest).
    """
    count, total, lower_prob, n_entries = map(
        F.col, ("count", "total", "inherited", "n_entries")
    )
    suffixes = lower_order.select(
        F.col("key").alias("suffix"), F.col("probability").alias("inherited")
    )
    entries = checkpoint(
        skew_safe_join(higher_order, suffixes, on=["suffix"]).drop("suffix"), "entries"
    )
    context_sums = entries.groupBy("context").agg(
        F.count("*").alias("n_entries"),
        F.sum(count).alias("count"),
        F.sum(lower_prob).alias("inherited"),
        F.sum(count * F.ln(count / lower_prob)).alias("surprise"),
    )

    residual_count = total - count
    residual_prob = F.greatest(1 - lower_prob, F.lit(math.ulp(1)))
    divergence = F.col("surprise") - count * F.ln(total)
    divergence += residual_count * F.ln(
        F.greatest(residual_count, F.lit(1)) / (total * residual_prob)
    )
    smoothing_mass = how.prior_weight + how.discount * n_entries
    normalizer = total + how.prior_weight
    backoff = (residual_count / residual_prob + smoothing_mass) / normalizer
    candidates = context_sums.join(
        lower_order.select(F.col("key").alias("context"), count.alias("total")),
        "context",
    )
    retained = candidates.where(divergence > entry_cost * n_entries).select(
        "context", total, n_entries, backoff.alias("backoff")
    )
    retained = checkpoint(retained, "contexts")

    smoothed_prob = (count - how.discount + smoothing_mass * lower_prob) / normalizer
    gain = F.log10(smoothed_prob / (lower_prob * F.col("backoff")))
    entries = skew_safe_join(entries, retained, on=["context"], how="left")
    entries = entries.select(
        "key",
        count,
        F.coalesce(smoothed_prob, lower_prob).alias("probability"),
        gain.alias("gain"),
    )
    contexts = retained.select(
        F.col("context").alias("key"), total.alias("count"), "backoff"
    )
    return contexts, checkpoint(entries, "probabilities")


def _collect_log_values(rows: DataFrame, name: str) -> tuple[pd.Index, np.ndarray]:
    table = rows.select("key", name).toArrow().sort_by("key")
    return pd.Index(table["key"].to_numpy()), np.log10(table[name].to_numpy())


def _select_score_deltas(
    rows: DataFrame, gain: Column, at_root: bool = False
) -> DataFrame:
    n_known = F.lit(int(at_root))
    root_score = gain if at_root else F.lit(0.0)
    return rows.select(
        "key",
        n_known.alias("n_known"),
        root_score.alias("root_score"),
        gain.alias("score"),
    )


def _merged(bucket: pa.Table) -> pa.Table:
    """Compact a bucket's shuffled records into a few rows, summing the context and entry deltas for each key."""
    records, _ = buckets.unpack_records(bucket["records"], _RARE_NGRAM_DTYPE)
    keys, order, group_starts = _sort_and_group_keys(records["key"])
    sums = [
        np.add.reduceat(records[name][order], group_starts)
        for name in _SCORE_DELTA_DTYPE.names
    ]
    lengths = np.diff(np.arange(0, len(keys), _RECORDS_PER_ROW), append=len(keys))
    rows = buckets.pack_records(
        np.rec.fromarrays([keys, *sums], _RARE_NGRAM_DTYPE), lengths
    )
    return pa.table(
        {"bucket": pa.repeat(bucket["bucket"][0], len(rows)), "records": rows}
    )


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> LanguageModel:
    """Fit a model on exact counts over the ``text`` column, with one pass for the vocabulary and one per depth.

    Null or empty texts contribute only the end-of-text token, and duplicate rows are counted separately. With no
    input rows, every word maps to the unknown word, which has probability 1.
    """
    texts = docs.select(text_or_empty().alias("text"))
    count = F.col("count")
    min_buckets = _BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    vocabulary = _count_words(texts, min_buckets)
    n_tokens, n_distinct = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    normalizer = n_tokens + settings.added_count * (n_distinct + 1)
    vocabulary = vocabulary.withColumn(
        "probability", (count + settings.added_count) / normalizer
    )
    entry_cost = settings.penalty * math.log(max(n_tokens, 2)) / 2
    is_frequent = count >= max(
        settings.min_count, math.ceil(n_tokens * settings.broadcast_share)
    )
    n_buckets = max(math.ceil(n_tokens / _KEYS_PER_BUCKET), min_buckets)

    lower_order = vocabulary.where(count >= settings.min_count)
    levels = []
    rare_deltas = [
        _select_score_deltas(
            vocabulary.where(~is_frequent),
            F.log10(1 + count / settings.added_count),
            at_root=True,
        )
    ]
    # Of the checkpoints created below, only the rare n-gram table outlives the scratch scope.
    outer_context = copy_context()
    with scratch_scope(docs.sparkSession):
        for depth in range(1, settings.max_depth + 1):
            higher_order = _count_ngrams(
                texts, lower_order, depth, n_buckets, settings.min_count
            )
            if higher_order.isEmpty():
                break
            contexts, lower_order = _prune_and_smooth(
                lower_order, higher_order, entry_cost, settings
            )
            entries = lower_order.where(F.col("gain").isNotNull())
            backoffs = _collect_log_values(contexts.where(is_frequent), "backoff")
            levels.append(
                TreeLevel(
                    *backoffs,
                    *_collect_log_values(entries.where(is_frequent), "probability"),
                )
            )
            rare_deltas.append(
                _select_score_deltas(contexts.where(~is_frequent), F.log10("backoff"))
            )
            rare_deltas.append(
                _select_score_deltas(entries.where(~is_frequent), F.col("gain"))
            )
        bucketed = buckets.deal(
            union_all(rare_deltas), _RARE_NGRAM_DTYPE, n_buckets
        ).groupBy("bucket")
        rare_deltas = outer_context.run(
            checkpoint,
            bucketed.applyInArrow(_merged, buckets.PACKED_TYPE),
            "rare-sequences",
        )

    words, log_root = _collect_log_values(vocabulary.where(is_frequent), "probability")
    tree = SuffixTree(
        words,
        np.append(log_root, math.log10(settings.added_count / normalizer)),
        levels,
    )
    return LanguageModel(tree, rare_deltas, n_buckets, n_tokens, settings)


def _build_schema_with_doc_id(docs: DataFrame, columns: str) -> StructType:
    return StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(columns)]
    ).toNullable()


def _score_blocks(
    docs: DataFrame, tree: Broadcast, rare: Broadcast, n_buckets: int
) -> DataFrame:
    """Return lookup requests and partial scores for each ``block`` of texts.

    Rows with a ``bucket`` hold the block's sorted, distinct lookup keys. Each remaining row holds one text's scores
    from the broadcast tree, with ``places`` giving the indices of its rare n-grams within those keys.
    """

    def score_block(block: pa.RecordBatch) -> pa.Table:
        row_ids, doc_ids, texts = block.columns
        scores = pa.concat_batches(
            [
                tree.value.score(texts[chunk], rare.value)
                for chunk in text_batch_slices(texts)
            ]
        )
        keys, key_indices = _factorize_keys(scores["rare_keys"].flatten().to_numpy())
        key_indices = buckets.pack_records(
            key_indices, scores["rare_keys"].value_lengths().to_numpy()
        )
        scores = (
            scores.drop_columns("rare_keys")
            .add_column(0, "doc_id", doc_ids)
            .append_column("places", key_indices)
        )
        tables = [
            pa.table(scores),
            pa.table(buckets.pack_by_bucket(keys, keys, n_buckets)),
        ]
        rows = pa.concat_tables(tables, promote_options="default")
        return rows.append_column("block", pa.repeat(row_ids[0], len(rows)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in text_batch_slices(batch["text"], _BLOCK_BYTES):
                yield from score_block(batch[block_slice]).to_batches()

    indexed_docs = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    return map_batches(
        indexed_docs, score_batches, _build_schema_with_doc_id(docs, _BLOCKS_SCHEMA)
    )


def _look_up_score_deltas(requests: pa.Table, rare: pa.Table) -> pa.Table:
    """Look up the score deltas for the requested keys in one bucket. Missing keys get zero deltas."""
    requested_keys, lengths = buckets.unpack_records(requests["records"], _KEY)
    results = np.zeros(len(requested_keys), _SCORE_DELTA_DTYPE)
    if len(rare) and len(requests):
        records, _ = buckets.unpack_records(rare["records"], _RARE_NGRAM_DTYPE)
        deltas = np.zeros(len(records) + 1, _SCORE_DELTA_DTYPE)
        for name in _SCORE_DELTA_DTYPE.names:
            deltas[name][:-1] = records[name]
        results = deltas.take(pd.Index(records["key"]).get_indexer(requested_keys))
    return requests.select(["block", "bucket"]).append_column(
        "additions", buckets.pack_records(results, lengths)
    )


def _apply_score_deltas(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Add the looked-up deltas to a block's partial scores and return the final scores per text."""
    key_indices, lengths = buckets.unpack_records(texts["places"], _PLACE)
    deltas = buckets.unpack_records(
        answers.sort_by("bucket")["additions"], _SCORE_DELTA_DTYPE
    )[0].take(key_indices)
    scores = {name: texts[name].to_numpy() for name in _SCORE_DELTA_DTYPE.names}
    scores = {
        name: base + arrays.segment_sums(deltas[name].astype(base.dtype), lengths)
        for name, base in scores.items()
    }
    return pa.table(
        {"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"], **scores}
    )


def _add_rare_ngram_scores(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the rare n-gram score deltas to each text in the checkpointed blocks."""
    (n_tokens,) = blocks.agg(F.zeroifnull(F.sum("n_tokens"))).first()
    # When the input is much larger than the training corpus, replicate each bucket and salt its lookup requests.
    n_replicas = n_tokens // (model.n_buckets * _KEYS_PER_BUCKET) + 1
    rare = model.rare.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    ).groupBy("bucket", "copy")
    salt = F.pmod(F.hash("block"), F.lit(n_replicas)).alias("copy")

    requests = blocks.where(F.isnotnull("bucket")).select(
        "bucket", salt, "block", "records"
    )
    deltas = (
        requests.groupBy("bucket", "copy")
        .cogroup(rare)
        .applyInArrow(_look_up_score_deltas, _LOOKUP_RESULTS_SCHEMA)
    )
    partial_scores = blocks.where(F.isnull("bucket")).drop("bucket", "records")
    cogrouped = partial_scores.groupBy("block").cogroup(deltas.groupBy("block"))
    return cogrouped.applyInArrow(
        _apply_score_deltas, _build_schema_with_doc_id(blocks, _SCORES_SCHEMA)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per input row, even for null or duplicate ``doc_id`` values.

    The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probability
    under the root alone (``root_score``) and under the full tree (``score``), and the per-token ``perplexity``.
    Other input columns are dropped. A null or empty text is scored as a single end-of-text token. As in fitting,
    ``docs`` is evaluated several times and must be deterministic.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    tree, rare_filter = map(
        spark.sparkContext.broadcast,
        (model.tree, build_bloom_filter_from_packed(model.rare, _RARE_NGRAM_DTYPE)),
    )
    n_texts, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_parts = min(
        (n_texts + n_bytes // _BYTES_PER_TOKEN) // _TOKENS_PER_JOIN + 1, _MAX_JOINS
    )

    # Block checkpoints are about as large as the input text, so only each part's final scores are retained.
    outer_context, scored_parts = copy_context(), []
    for part in range(n_parts):
        with scratch_scope(spark):
            part_docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(n_parts)) == part)
            blocks = checkpoint(
                _score_blocks(part_docs, tree, rare_filter, model.n_buckets), "scores"
            )
            scored_parts.append(
                outer_context.run(
                    checkpoint, _add_rare_ngram_scores(blocks, model), "whole-scores"
                )
            )
    return union_all(scored_parts).withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
