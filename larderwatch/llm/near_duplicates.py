"""Near-duplicate clustering by weighted Jaccard similarity, using BagMinHash.

Two texts match if their word shingle multisets are similar enough, and a cluster (or class) is a connected component
of the match graph. No step enumerates all pairs in a bucket or caps the bucket size:

1. Texts with the same multiset collapse into one *node*, so exact duplicates add no further cost.
2. Signatures are split into LSH bands. Each bucket's most central node is its *pivot*, and the other nodes are
   verified against it by exact overlap. This resolves every bucket whose members all match the pivot.
3. In the remaining buckets, two members may still match each other. If so, they share one of their rarest shingles
   (prefix filtering, Xiao et al., 2008), which leaves few candidates even when millions of texts share a
   passage. Candidates are compared in tiles of bounded size, and each tile emits only a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.llm import arrays, bag_minhash, frames
from larderwatch.llm.frames import DOC_KEY_COLUMNS, checkpoint, map_texts
from larderwatch.operators.graphs import connected_components
from larderwatch.operators.joins import skew_safe_join

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SKETCH_TYPE = (
    "digest_high bigint, digest_low bigint, size bigint, buckets array<bigint>"
)
# Per-node overhead added to the shingle count when sizing blocks. This bounds the number of nodes in a tile.
_NODE_VOLUME = 256
_COLUMN_BATCH_SIZE = 2048
# Tolerance for the filters before the exact comparison, so that rounding errors never drop a match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_slots) ** n_bands``. By default
    that is 3 in a million, and under 1 in 10^12 at a similarity of 0.9. ``block_shingles`` is half the number of
    shingles a task compares at once, and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_slots: int = 5
    block_shingles: int = 1 << 18

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit digest and size of each text's shingle multiset, and its bucket in each band."""
        bags = bag_minhash.build_shingle_bags(texts, self.shingle_words)
        shingle_hashes, sizes = bags.units(), bags.sizes()
        buckets = bag_minhash.compute_band_keys(
            bag_minhash.compute_signatures(bags, self.n_bands * self.band_slots),
            self.n_bands,
        )
        return arrays.to_struct_array(
            digest_high=arrays.segment_sums(shingle_hashes, sizes).view(np.int64),
            digest_low=arrays.segment_sums(arrays.mix64(shingle_hashes), sizes).view(
                np.int64
            ),
            size=sizes,
            buckets=arrays.to_list_array(
                buckets.ravel(), np.full(len(texts), self.n_bands)
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle multiset as a set, with a distinct hash for each occurrence of a shingle."""
        bags = bag_minhash.build_shingle_bags(texts, self.shingle_words)
        return arrays.to_list_array(bags.units().view(np.int64), bags.sizes())


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


@dataclass(frozen=True)
class _Corpus:
    """The input documents, with the document key and sketch of each row."""

    docs: DataFrame
    sketches: DataFrame

    @classmethod
    def sketched(cls, docs: DataFrame, likeness: SimilarityConfig) -> _Corpus:
        sketches = docs.select(
            *frames.doc_key_columns(),
            map_texts(likeness.sketch, _SKETCH_TYPE).alias("sketch"),
        )
        return cls(
            docs, checkpoint(sketches.select(*DOC_KEY_COLUMNS, "sketch.*"), "sketches")
        )

    def one_row_each(self, doc_keys: DataFrame, columns: str = "*") -> DataFrame:
        """Return one row per key in ``doc_keys``, with the document's ``columns`` and any non-key ``doc_keys`` columns.

        The keys in ``doc_keys`` must be unique. Heavily duplicated rows are hot keys, which are detected from the
        sketches to avoid scanning the texts.
        """
        key_aliases = {name: frames.temp_column_name() for name in DOC_KEY_COLUMNS}
        keyed_docs = self.docs.select(
            columns,
            *(
                col.alias(name)
                for col, name in zip(frames.doc_key_columns(), key_aliases.values())
            ),
        )
        doc_keys, sketches = (
            df.withColumnsRenamed(key_aliases) for df in (doc_keys, self.sketches)
        )
        join_keys = list(key_aliases.values())
        return (
            skew_safe_join(keyed_docs, doc_keys, on=join_keys, sized_by=sketches)
            .dropDuplicates(join_keys)
            .drop(*join_keys)
        )


def _pivot_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each of its buckets, setting ``sizes_fit`` if their sizes allow a match.

    A node's ``centrality`` is the total size of the buckets it shares with other nodes.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = checkpoint(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1),
        "shared-buckets",
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = skew_safe_join(node_buckets, shared_buckets, on=["bucket"]).withColumn(
        "centrality", centrality
    )
    members = checkpoint(members.drop("count"), "bucket-members")

    pivot = F.max(F.struct("centrality", F.col("node").alias("pivot"), "size")).alias(
        "best"
    )
    pairs = skew_safe_join(
        members.drop("centrality"), members.groupBy("bucket").agg(pivot), on=["bucket"]
    )
    sizes_fit = (
        F.least("size", "best.size") / F.greatest("size", "best.size") >= threshold
    )
    pairs = pairs.select(
        "node", "best.pivot", "best.centrality", sizes_fit.alias("sizes_fit")
    )
    return checkpoint(
        pairs.filter(F.col("node") != F.col("pivot")).distinct(), "pivot-pairs"
    )


def _shingle_sets(
    corpus: _Corpus, nodes: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each paired ``node`` with its ``shingles``, its ``pivots`` and an ``is_pivot`` flag."""
    endpoints = F.stack(
        F.lit(2),
        "node",
        F.struct("pivot", "centrality", "sizes_fit"),
        "pivot",
        F.lit(None),
    )
    paired_nodes = (
        pairs.select(endpoints.alias("node", "pair"), "sizes_fit")
        .filter(F.isnotnull("pair") | F.col("sizes_fit"))
        .groupBy("node")
        .agg(
            F.collect_list("pair").alias("pivots"),
            F.some(F.isnull("pair")).alias("is_pivot"),
        )
    )
    texts = corpus.one_row_each(
        nodes.select(*DOC_KEY_COLUMNS, "node", "size").join(paired_nodes, "node"),
        "text",
    )
    shingles = map_texts(likeness.shingles, "array<bigint>").alias("shingles")
    return checkpoint(
        texts.select(*paired_nodes.columns, "size", shingles), "shingle-sets"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Set ``is_link`` on each pair by exact similarity. Shingles are only shuffled for pairs with ``sizes_fit``."""
    members = shingle_sets.select(
        "node", "size", "shingles", F.inline("pivots")
    ).filter("sizes_fit")
    pivots = (
        shingle_sets.filter("is_pivot")
        .select("node", "size", "shingles")
        .toDF("pivot", "pivot_size", "pivot_shingles")
    )
    joined_pairs = skew_safe_join(members, pivots, on=["pivot"])
    joined_pairs = joined_pairs.withColumn(
        "overlap", F.size(F.array_intersect("shingles", "pivot_shingles"))
    )
    similarity = F.col("overlap") / (
        F.col("size") + F.col("pivot_size") - F.col("overlap")
    )
    compared_pairs = joined_pairs.select(
        "node", "pivot", "centrality", (similarity >= threshold).alias("is_link")
    )
    pruned_pairs = pairs.filter(~F.col("sizes_fit")).withColumnRenamed(
        "sizes_fit", "is_link"
    )
    return checkpoint(compared_pairs.unionByName(pruned_pairs), "verified-pairs")


def _unsettled(verified_pairs: DataFrame) -> DataFrame:
    """Return each ``node`` that may have an unverified match. Nodes sharing a ``label`` are known to be connected."""
    pivot_flags = verified_pairs.groupBy("pivot").agg(
        ((F.count("*") > 1) & ~F.every("is_link")).alias("is_mixed")
    )
    best_pivot = F.max(F.when(F.col("is_link"), F.struct("centrality", "pivot")))[
        "pivot"
    ]
    return (
        skew_safe_join(verified_pairs, pivot_flags, on=["pivot"])
        .groupBy("node")
        .agg(
            F.coalesce(best_pivot, "node").alias("label"),
            F.some("is_mixed").alias("is_unsettled"),
        )
        .filter("is_unsettled")
        .select("node", "label")
    )


def _find_candidate_groups(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Group nodes by prefix filtering, so that any two matching nodes with different labels share a ``group``.

    With shingles ordered from rare to common, ``left`` counts a node's shingles from a given one onwards. The overlap
    of two nodes cannot exceed ``left`` at their first shared shingle, so shingles where it is too small are pruned.
    """
    threshold -= _EPSILON
    node_shingles = shingle_sets.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked_shingles = skew_safe_join(
        node_shingles, shared_shingles, on=["shingle"]
    ).withColumn("left", n_remaining)
    prefixes = checkpoint(
        ranked_shingles.filter(F.col("left") >= threshold * F.col("size")).drop(
            "count"
        ),
        "rarest-shingles",
    )

    min_sizes = prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("smallest"))
    candidates = checkpoint(
        skew_safe_join(prefixes, min_sizes, on=["shingle"]).filter(
            F.col("left") >= min_overlap
        ),
        "viable",
    )

    # Near duplicates share many rare shingles. Keying each group by its minimum node id merges most of these groups.
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    groups = (
        candidates.groupBy("shingle")
        .agg(F.min("node").alias("group"), is_mixed)
        .filter("is_mixed")
    )
    members = skew_safe_join(candidates, groups, on=["shingle"]).select(
        "group", "node", "label", "size"
    )
    return checkpoint(members.distinct(), "suspects")


def _assign_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks and assign each ``node`` to every ``tile`` pairing its block with another.

    The group's largest label gets dedicated blocks, which do not need to be compared with each other.
    """
    volumes = candidates.groupBy("group", "label").agg(
        F.sum(F.col("size") + _NODE_VOLUME).alias("volume")
    )
    block_counts = volumes.groupBy("group").agg(
        F.max(F.struct("volume", "label"))["label"].alias("main_label"),
        F.ceil(F.max("volume") / block_shingles).alias("n_main"),
        F.ceil((F.sum("volume") - F.max("volume")) / block_shingles).alias("n_rest"),
    )
    is_main = F.col("label") == F.col("main_label")
    node_hash = F.xxhash64("node")
    n_main, n_rest = F.col("n_main"), F.col("n_rest")
    block = F.when(is_main, n_rest + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    assignments = skew_safe_join(candidates, block_counts, on=["group"])
    assignments = assignments.select(
        "group",
        "node",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.filter(F.col("block") != F.col("partner")).select(
        "node", tile.alias("tile")
    )


def _jaccard_matrix(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarities from the incidence matrix times its transpose. Ignore the diagonal."""
    sizes = sets.value_lengths().to_numpy()
    _, value_ids, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[value_ids] > 1
    row_ids = arrays.lengths_to_segment_ids(sizes)[is_shared]
    batch_ids, column_ids = np.divmod(
        (np.cumsum(counts > 1) - 1)[value_ids[is_shared]], _COLUMN_BATCH_SIZE
    )
    overlap = np.zeros((len(sets), len(sets)))
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[row_ids[batch_ids == batch_id], column_ids[batch_ids == batch_id]] = 1
        overlap += incidence @ incidence.T
    return overlap / (sizes[:, None] + sizes - overlap)


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix, return the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(roots)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _find_duplicate_edges(
    corpus: _Corpus, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connected components as the full match graph."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = _spanning_forest(
            _jaccard_matrix(tile["shingles"].combine_chunks()) >= likeness.threshold
        )
        return pa.table({"node": tile["node"], "neighbour": tile["node"].take(roots)})

    pairs = _pivot_pairs(nodes, likeness.threshold)
    shingle_sets = _shingle_sets(corpus, nodes, pairs, likeness)
    verified_pairs = _verify_pairs(pairs, shingle_sets, likeness.threshold)
    members = shingle_sets.filter(F.size("pivots") > 0).select(
        "node", "size", "shingles"
    )
    unresolved_nodes = checkpoint(
        members.join(checkpoint(_unsettled(verified_pairs), "unsettled"), "node"),
        "unsettled-sets",
    )
    tiles = _assign_tiles(
        _find_candidate_groups(unresolved_nodes, likeness.threshold),
        likeness.block_shingles,
    )
    tile_shingles = tiles.join(unresolved_nodes.select("node", "shingles"), "node")
    tile_edges = tile_shingles.groupBy("tile").applyInArrow(
        find_tile_edges, "node bigint, neighbour bigint"
    )
    return tile_edges.union(verified_pairs.filter("is_link").select("node", "pivot"))


def _find_components(corpus: _Corpus, likeness: SimilarityConfig) -> DataFrame:
    """Return each node's digest, minimum document key, row count (``copies``) and connected ``component``."""
    first_row = F.min(F.struct(*DOC_KEY_COLUMNS, "size", "buckets")).alias("first")
    nodes = corpus.sketches.groupBy(*_DIGEST_COLUMNS).agg(
        first_row, F.count("*").alias("copies")
    )
    nodes = nodes.select(
        F.monotonically_increasing_id().alias("node"),
        *_DIGEST_COLUMNS,
        "copies",
        "first.*",
    )
    nodes = checkpoint(nodes, "nodes")

    components = nodes.drop("buckets").join(
        connected_components(_find_duplicate_edges(corpus, nodes, likeness)),
        "node",
        "left",
    )
    return checkpoint(
        components.withColumn("component", F.coalesce("component", "node")),
        "components",
    )


def _summarize_components(components: DataFrame) -> DataFrame:
    """Return the minimum document key (``first``) and the ``class_size`` of each ``component``."""
    aggregations = F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), F.sum(
        "copies"
    ).alias("class_size")
    return components.groupBy("component").agg(*aggregations)


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id), ``class_size`` and ``is_duplicate`` per input row.

    A text shorter than one shingle only matches texts with the same words. All texts without words, including nulls,
    form one cluster. Rows with the same id and text get the same result, and each counts towards the cluster size.
    Null ids sort first, and ties between different texts with the same id are broken by text hash.
    """
    corpus = _Corpus.sketched(docs, likeness)
    components = _find_components(corpus, likeness)
    clusters_by_digest = skew_safe_join(
        components.select(*_DIGEST_COLUMNS, "component"),
        _summarize_components(components),
        on=["component"],
    )
    return skew_safe_join(
        corpus.sketches.select(*DOC_KEY_COLUMNS, *_DIGEST_COLUMNS),
        clusters_by_digest,
        on=_DIGEST_COLUMNS,
    ).select(
        frames.doc_id_from_key("doc").alias("doc_id"),
        frames.doc_id_from_key("first.doc").alias("class_id"),
        "class_size",
        (F.struct(*DOC_KEY_COLUMNS) != F.col("first")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` cluster: the minimum-id row, with all its columns."""
    corpus = _Corpus.sketched(docs, likeness)
    return corpus.one_row_each(
        _summarize_components(_find_components(corpus, likeness)).select("first.*")
    )
