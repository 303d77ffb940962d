"""A forest of random-projection trees, and exact reranking of the vectors in its leaves."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.batches import iter_build_probe_groups

MATCH_COLUMNS = ["query_id", "vec_id", "score"]

# Matrix multiplication may round equal scores differently, so candidates this close to the top-k cutoff are rescored.
_ROUNDING_TOLERANCE = 1e-9
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees that split on hyperplanes.

    Node ``n`` (1-based) routes a vector to ``2n + 1`` if it lies above the node's hyperplane, otherwise to ``2n``.
    ``normals`` and ``offsets`` are indexed by tree and node. Leaf ids are consecutive across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Fit to ``sample``, splitting each node at the median projection onto the line between two random members."""
        rng = np.random.default_rng(seed)
        points = l2_normalize(sample)
        normals = np.zeros((trees, 1 << depth, points.shape[1]))
        offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            subsets = {1: points}
            for node in range(1, 1 << depth):
                subset = subsets.pop(node)
                a, b = subset[rng.choice(len(subset), 2, replace=False)]
                normals[tree, node] = l2_normalize(
                    a - b if (a != b).any() else rng.normal(size=len(a))
                )
                projections = subset @ normals[tree, node]
                offsets[tree, node] = np.median(projections)
                subsets[2 * node], subsets[2 * node + 1] = np.array_split(
                    subset[np.argsort(projections, kind="stable")], 2
                )
        return cls(normals, offsets)

    @property
    def width(self) -> int:
        """The number of leaves in a tree."""
        return self.offsets.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, leaf_ids = l2_normalize(vectors), []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.width.bit_length() - 1):
                nodes = 2 * nodes + (
                    (points * normals[nodes]).sum(axis=1) > offsets[nodes]
                )
            leaf_ids.append(nodes + (tree - 1) * self.width)
        return np.column_stack(leaf_ids)

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances to the hyperplanes the vector must cross to reach it.
        """
        point, n_leaves = l2_normalize(vector), self.width
        queue = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node].dot(point) - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * n_leaves


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


def extract_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def rerank_leaves(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` build-side vectors for each query, among those in the ``leaves`` it probes."""
    for build_batch, probe_batches in iter_build_probe_groups(
        batches, "branch", "part"
    ):
        leaf_ids = build_batch["leaves"].flatten().to_numpy()
        rows_by_leaf = {
            leaf: np.flatnonzero(leaf_ids == leaf) for leaf in np.unique(leaf_ids)
        }
        for queries in probe_batches:
            probed_leaves = queries["leaves"].flatten().to_numpy()
            query_indices = np.repeat(
                np.arange(len(queries)), queries["leaves"].value_lengths().to_numpy()
            )
            yield top_k_matches(
                queries,
                build_batch,
                (
                    (query_indices[probed_leaves == leaf], rows_by_leaf[leaf])
                    for leaf in rows_by_leaf
                ),
                k,
            )


def scan_all(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches by brute force, per chunk of up to ``_BATCH_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch[start : start + _BATCH_ROWS]
            yield top_k_matches(
                queries, rows, [(np.arange(len(queries)), np.arange(len(rows)))], k
            )


def top_k_matches(
    queries: pa.RecordBatch | pa.Table,
    rows: pa.RecordBatch,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.RecordBatch:
    """Return ``query_id, vec_id, score`` for each query's top ``k`` candidates by cosine, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = extract_vectors(queries)
    row_vectors = extract_vectors(rows)
    query_norms, row_norms = (
        np.sqrt((vectors * vectors).sum(axis=1))
        for vectors in (query_vectors, row_vectors)
    )
    top_scores = np.full((len(queries), k), -np.inf)
    matches = []
    for group_queries, group_rows in candidate_groups:
        cosines = (
            query_vectors[group_queries]
            @ row_vectors[group_rows].T
            / np.outer(query_norms[group_queries], row_norms[group_rows])
        )
        not_self = query_ids[group_queries, None] != row_ids[group_rows]
        top_scores[group_queries] = np.partition(
            np.hstack(
                [top_scores[group_queries], np.where(not_self, cosines, -np.inf)]
            ),
            -k,
        )[:, -k:]
        query_idx, row_idx = np.nonzero(
            not_self & (cosines >= top_scores[group_queries, :1] - _ROUNDING_TOLERANCE)
        )
        matches.append(
            (group_queries[query_idx], group_rows[row_idx], cosines[query_idx, row_idx])
        )
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    meets_cutoff = scores >= top_scores[query_idx, 0] - _ROUNDING_TOLERANCE
    query_idx = query_idx[meets_cutoff]
    row_idx = row_idx[meets_cutoff]
    scores = scores[meets_cutoff]

    for start in range(0, len(scores), _BATCH_ROWS):
        chunk_queries = query_idx[start : start + _BATCH_ROWS]
        chunk_rows = row_idx[start : start + _BATCH_ROWS]
        dot_products = (query_vectors[chunk_queries] * row_vectors[chunk_rows]).sum(
            axis=1
        )
        scores[start : start + _BATCH_ROWS] = dot_products / (
            query_norms[chunk_queries] * row_norms[chunk_rows]
        )
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.record_batch(
        [query_ids[query_idx[order]], row_ids[row_idx[order]], scores[order]],
        MATCH_COLUMNS,
    )
