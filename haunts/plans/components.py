"""Connected components by iterative graph contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from haunts.plans.joins import lookup_join
from haunts.plans.scratch import LoopState, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column DataFrame in both directions."""
    a, b = edges.columns
    return edges.select(
        inline(array(struct(a, b), struct(col(b).alias(a), col(a).alias(b))))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for single-column ``nodes`` and two-column undirected ``edges``.

    A component's ID is its smallest node. Each iteration merges every node into the neighbour that comes
    first in a new pseudo-random order. The graph shrinks by a constant factor regardless of its shape, so even a
    long chain converges in a logarithmic number of iterations.
    """
    mappings, edge_state = [], LoopState()
    edges = edge_state.advance(_deduplicate_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for node_col in edges.columns:
            edges = (
                lookup_join(edges, mapping.toDF(node_col, "target"), node_col)
                .drop(node_col)
                .withColumnRenamed("target", node_col)
            )
        edges = edge_state.advance(_deduplicate_edges(edges))

    # Compose the mappings in reverse, starting from the last and smallest, so each is joined only once.
    identity_mapping = nodes.toDF("node").withColumn("target", col("node"))
    labels = reduce(
        lambda acc, earlier: _compose_mappings(earlier, acc),
        [*reversed(mappings), identity_mapping],
    )
    return labels_to_components(materialize(labels))


def labels_to_components(labels: DataFrame) -> DataFrame:
    """Convert ``node, label`` to ``node, component, size``, using each group's smallest node as its ID."""
    labels = labels.toDF("node", "label")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the ``target`` reached by two hops towards the lowest-hash neighbour."""

    def node_hash(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_node = when(node_hash("a") < node_hash("b"), col("a")).otherwise(col("b"))
    candidates = symmetrize_edges(edges).select(
        col("a").alias("node"), min_hash_node.alias("target")
    )
    targets = candidates.groupBy("node").agg(
        min_by("target", node_hash("target")).alias("target")
    )
    return _compose_mappings(targets, targets)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node, target`` mappings. Targets missing from ``second`` are left unchanged."""
    joined = lookup_join(first, second.toDF("target", "onward"), "target", "left")
    return joined.select("node", coalesce("onward", "target").alias("target"))
