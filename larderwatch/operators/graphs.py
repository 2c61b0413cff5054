"""Graph algorithms implemented as iterative joins. Results are materialized to shared storage to truncate lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize, materialize_with_count
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join

_STEPS_PER_WRITE = 8


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated edges in both directions, excluding self-loops, and their count."""
    symmetric = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return materialize_with_count(
        edges.filter(F.col("node") != F.col("neighbour")).select(symmetric).distinct(),
        "edges",
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``component``: the node with the smallest hash within two hops."""

    def hash_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("name")
        )

    one_hop_min = edges.groupBy("neighbour").agg(
        F.min(F.least(hash_key("node"), hash_key("neighbour"))).alias("least")
    )
    candidates = skew_safe_join(edges, one_hop_min, on=["neighbour"])
    return candidates.groupBy("node").agg(F.min("least")["name"].alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node`` in the undirected edges ``(node, neighbour)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a randomly chosen nearby
    node. The graph shrinks by a constant factor per iteration, so even a long chain takes a logarithmic number
    of progressively cheaper iterations. Searching two hops lets a hub merge with all its neighbours at once.
    """
    edges, edge_count = _symmetrize_edges(edges)
    contractions = []
    while edge_count:
        representatives = materialize(
            _pick_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        node_mapped = skew_safe_join(edges, representatives, on=["node"])
        contracted = skew_safe_join(
            node_mapped,
            representatives.toDF("neighbour", "other"),
            on=["neighbour"],
            sized_by=edges,
        )
        edges, edge_count = _symmetrize_edges(
            contracted.select("component", "other").toDF("node", "neighbour")
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = skew_safe_join(
            contraction, labels.toDF("component", "final"), on=["component"], how="left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``.

    Teleportation and dangling nodes are routed through a virtual node with a null id that links to all others.
    This preserves the relative scores of the real nodes and makes each iteration one join and one sum, with no
    global aggregate to collect in between. The virtual node has a self-loop of 0.5 to prevent oscillation.
    """
    virtual_node = F.lit(None)
    links = edges.join(nodes, "source").select(
        "source", "target", damping * F.col("weight") / F.col("out")
    )
    to_virtual = nodes.select(
        "source", virtual_node, F.when(F.col("out") > 0, 1 - damping).otherwise(1.0)
    )
    from_virtual = nodes.select(virtual_node, "source", F.lit(0.5 / node_count))
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_node, virtual_node, F.lit(0.5)
    )
    return union_all([links, to_virtual, from_virtual, self_loop]).toDF(
        "source", "target", "share"
    )


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    joined = transitions.join(scores, F.col("source").eqNullSafe(F.col("node")))
    return joined.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.col("share") * F.col("score")).alias("score")
    )


def _l1_distance(scores: DataFrame, previous_scores: DataFrame) -> float:
    signed_scores = scores.union(previous_scores.withColumn("score", -F.col("score")))
    return (
        signed_scores.groupBy("node")
        .agg(F.sum("score").alias("change"))
        .agg(F.sum(F.abs("change")))
        .first()[0]
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from distinct edges ``(source, target, weight)``.

    Dangling nodes distribute their score evenly across all nodes, and scores sum to 1. Iteration stops once the
    L1 change over ``_STEPS_PER_WRITE`` iterations is below ``tolerance``. ``edges`` is read several times.
    """
    endpoints = F.stack(
        F.lit(2), "source", "weight", "target", F.col("weight") * 0
    ).alias("source", "weight")
    out_weights = (
        edges.select(endpoints).groupBy("source").agg(F.sum("weight").alias("out"))
    )
    nodes, node_count = materialize_with_count(out_weights, "nodes")
    scores = nodes.select(
        F.col("source").alias("node"), F.lit(1 / max(node_count, 1)).alias("score")
    )
    if not node_count:
        return scores

    transitions = materialize(
        _build_transitions(edges, nodes, node_count, damping), "moves"
    )
    while True:
        previous_scores = scores
        for _ in range(_STEPS_PER_WRITE):
            scores = _propagate_scores(transitions, scores)
        scores = materialize(scores, "scores")
        if _l1_distance(scores, previous_scores) < tolerance:
            break
    real_nodes = scores.filter(F.col("node").isNotNull())
    return real_nodes.withColumn(
        "score", F.col("score") / real_nodes.agg(F.sum("score")).scalar()
    )
