"""Set similarity join on a block of sets, using an R-tree of their count vectors.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two sets
is at most the sum of their element-wise minima, and a bounding box's upper corner gives that bound for all its points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from haunts.llm.kernels.batches import iter_build_probe_groups, lengths_to_offsets

BLOCK_KEY = ("leader", "block")
FAN_OUT = 8
LEAF_POINTS = 32
_FEWEST_GROUPS, _MOST_GROUPS = 16, 1024


class RTreeNode:
    """An R-tree node, bulk-loaded top-down by splitting its points along the axis with the largest range."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        node_points = points[members]
        sizes = node_points.sum(axis=1)
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.smallest = sizes.min()
        self.largest = sizes.max()
        self.members, self.children = members, []
        if len(members) > LEAF_POINTS:
            axes = np.column_stack([sizes, node_points])
            ordered = members[
                np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], kind="stable")
            ]
            slabs = np.array_split(
                ordered, min(FAN_OUT, -(-len(members) // LEAF_POINTS))
            )
            self.children = [RTreeNode(points, slab) for slab in slabs]

    def search(
        self, points: np.ndarray, probe_indices: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's members with the ``probe_indices`` into ``points`` that may match one of them."""
        probe_points = points[probe_indices]
        overlap = np.minimum(
            np.minimum(probe_points, self.high).sum(axis=1), self.largest
        )
        union = np.maximum(
            np.maximum(probe_points, self.low).sum(axis=1),
            probe_points.sum(axis=1) + self.smallest - overlap,
        )
        probe_indices = probe_indices[_meets_threshold(overlap, union, threshold)]
        if len(probe_indices) and not self.children:
            yield self.members, probe_indices
        for child in self.children if len(probe_indices) else ():
            yield from child.search(points, probe_indices, threshold)


class IndexedBlock:
    """An indexed block of sets that can be self-joined or probed with other sets."""

    def __init__(self, rows: pa.RecordBatch, threshold: Fraction) -> None:
        self._sets = _extract_sets(rows)
        self._threshold = threshold
        self._groups = int(
            np.clip(np.mean(list(map(len, self._sets))), _FEWEST_GROUPS, _MOST_GROUPS)
        )
        self._points = self._count(self._sets)
        self._root = RTreeNode(self._points, np.arange(len(rows)))

    def join(
        self,
        probe_batch: pa.RecordBatch | None,
        should_verify: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(build_idx, probe_idx, jaccard)`` for similar sets. Self-join if ``probe_batch`` is None.

        ``should_verify(build_idx, probe_indices)`` is evaluated just before a pair is verified, so the caller can
        use earlier results to skip redundant comparisons.
        """
        sets = self._sets if probe_batch is None else _extract_sets(probe_batch)
        points = self._points if probe_batch is None else self._count(sets)
        unprocessed = np.ones(len(sets), bool)
        for build_indices, probe_indices in self._root.search(
            points, np.arange(len(sets)), self._threshold
        ):
            for build_idx in build_indices:
                if probe_batch is None:
                    unprocessed[build_idx] = False
                for probe_idx in self._survivors(
                    build_idx,
                    points,
                    probe_indices[
                        unprocessed[probe_indices]
                        & should_verify(build_idx, probe_indices)
                    ],
                ):
                    if should_verify(build_idx, probe_idx):
                        overlap = len(
                            np.intersect1d(
                                self._sets[build_idx],
                                sets[probe_idx],
                                assume_unique=True,
                            )
                        )
                        union = (
                            len(self._sets[build_idx]) + len(sets[probe_idx]) - overlap
                        )
                        if _meets_threshold(overlap, union, self._threshold):
                            yield build_idx, probe_idx, overlap / union

    def _survivors(
        self, build_idx: int, points: np.ndarray, probe_indices: np.ndarray
    ) -> np.ndarray:
        probe_points = points[probe_indices]
        overlap = np.minimum(probe_points, self._points[build_idx]).sum(axis=1)
        return probe_indices[
            _meets_threshold(
                overlap,
                probe_points.sum(axis=1) + len(self._sets[build_idx]) - overlap,
                self._threshold,
            )
        ]

    def _count(self, sets: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.bincount(hashes % self._groups, minlength=self._groups)
                for hashes in sets
            ],
            np.int32,
        )


def label_residents(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Set each build row's ``label`` to the smallest ``doc_id`` in its connected component within the block."""
    for build_batch, _ in iter_build_probe_groups(batches, *BLOCK_KEY):
        labels = build_batch["doc_id"].to_numpy().copy()
        matches = IndexedBlock(build_batch, threshold).join(
            None, lambda i, candidates: labels[i] != labels[candidates]
        )
        for build_idx, probe_idx, _ in matches:
            _merge_components(labels, build_idx, probe_idx)
        yield build_batch.select([*BLOCK_KEY, "doc_id"]).append_column(
            "label", pa.array(labels)
        )


def link_visitors(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of component labels merged by matches between probe rows and build rows."""
    for build_batch, probe_batches in iter_build_probe_groups(batches, *BLOCK_KEY):
        block, n_build = IndexedBlock(build_batch, threshold), len(build_batch)
        labels = build_batch["label"].to_numpy()
        for probe_batch in probe_batches:
            labels = np.concatenate([labels[:n_build], probe_batch["label"].to_numpy()])
            matches = block.join(
                probe_batch,
                lambda i, candidates: labels[i] != labels[n_build + candidates],
            )
            merges = np.array(
                [
                    _merge_components(labels, build_idx, n_build + probe_idx)
                    for build_idx, probe_idx, _ in matches
                ],
                np.int64,
            )
            yield pa.record_batch(list(merges.reshape(-1, 2).T), ["doc_id", "label"])


def list_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield all similar pairs within a block's build side and between its build and probe sides, smaller id first."""
    for build_batch, probe_batches in iter_build_probe_groups(batches, *BLOCK_KEY):
        block, build_ids = (
            IndexedBlock(build_batch, threshold),
            build_batch["doc_id"].to_numpy(),
        )
        for probe_batch in chain([None], probe_batches):
            probe_ids = (
                build_ids if probe_batch is None else probe_batch["doc_id"].to_numpy()
            )
            matches = block.join(
                probe_batch, lambda i, candidates: build_ids[i] != probe_ids[candidates]
            )
            if pairs := [
                (*sorted((build_ids[build_idx], probe_ids[probe_idx])), jaccard)
                for build_idx, probe_idx, jaccard in matches
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*pairs))), ["doc_id", "other_id", "jaccard"]
                )


def _merge_components(
    labels: np.ndarray, left_idx: int, right_idx: int
) -> tuple[int, int]:
    smaller, larger = sorted((labels[left_idx], labels[right_idx]))
    labels[labels == larger] = smaller
    return larger, smaller


def _meets_threshold(overlap, union, threshold: Fraction):
    return overlap * threshold.denominator >= union * threshold.numerator


def _extract_sets(rows: pa.RecordBatch) -> list[np.ndarray]:
    lists = rows["shingles"]
    elements = lists.flatten().to_numpy()
    return [
        elements[start:end]
        for start, end in pairwise(lengths_to_offsets(lists.value_lengths().to_numpy()))
    ]
