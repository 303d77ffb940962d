"""Tests for forest-based approximate nearest neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haunts.llm import neighbours, queries
from haunts.llm.kernels.forest import Forest
from haunts.llm.neighbours import VectorIndex
from tests.llm.support import with_conflicting_columns


def make_vectors_df(spark, vectors):
    ids = pa.array(list(vectors), pa.int64())
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def collect_neighbour_lists(result):
    matches_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def compute_recall(matches_by_query, matrix, query_stride):
    """Return recall@5, asserting that scores are exact cosine similarities in descending order."""
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    assert sorted(matches_by_query) == list(range(0, len(matrix), query_stride))
    hits = []
    for query_id, matches in matches_by_query.items():
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -np.inf
        ids, scores = map(list, zip(*matches))
        assert scores == pytest.approx(similarities[ids], abs=1e-12) and len(ids) == 5
        assert matches == sorted(matches, key=lambda match: (-match[1], match[0]))
        hits.extend(np.isin(np.argsort(-similarities, kind="stable")[:5], ids))
    return np.mean(hits)


def test_recall_with_duplicate_vectors_and_split_branches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BRANCH_ROWS", 1000)
    matrix = np.random.default_rng(0).normal(size=(12_000, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, dict(enumerate(matrix.tolist())))
    index = VectorIndex.build(vectors, sample_rows=3000)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    probes = index.probes_for(query_vectors, 5, 0.97, trial_queries=200)
    assert probes < index.forest.offsets.size / 10
    actual = collect_neighbour_lists(index.search(query_vectors, 5, probes))
    assert compute_recall(actual, matrix, 20) >= 0.93
    assert [vec_id for vec_id, _ in actual[0]] == [3, 6, 9, 12, 15]


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid = {1: [1, 0], 2: [2, 0], 3: [4, 0], 4: [0, -1]}
    invalid = {
        5: None,
        6: [0, 0],
        7: [1, None],
        8: [1, np.nan],
        9: [np.inf, 1],
        10: [],
        11: [1, 2, 3],
        None: [1, 0],
    }
    vectors = with_conflicting_columns(
        make_vectors_df(spark, valid | invalid), "score", "leaves", "rank"
    )
    vectors = vectors.union(vectors)
    assert collect_neighbour_lists(VectorIndex.build(vectors).search(vectors, 5)) == {
        1: [(2, 1), (3, 1), (4, 0)],
        2: [(1, 1), (3, 1), (4, 0)],
        3: [(1, 1), (2, 1), (4, 0)],
        4: [(1, 0), (2, 0), (3, 0)],
    }


@pytest.mark.parametrize("indexed", [{}, {1: [1, 2]}], ids=["empty", "only itself"])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    result = VectorIndex.build(make_vectors_df(spark, indexed)).search(
        make_vectors_df(spark, {1: [1, 2]}), 5
    )
    assert result.collect() == []
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )


def test_forest_walk_visits_query_leaves_first_and_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(257, 6))
    forest = Forest.grow(sample[1:], trees=3, depth=4, seed=0)
    visit_order = list(forest.walk(sample[0]))
    assert visit_order[:3] == forest.leaves(sample[:1])[0].tolist() and sorted(
        visit_order
    ) == list(range(48))


def test_query_recall_is_at_least_90_percent(spark, medium_folder):
    matrix = np.array(
        pq.read_table(f"{medium_folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            collect_neighbour_lists(queries.nearest_neighbours(spark, medium_folder)),
            matrix,
            50,
        )
        >= 0.9
    )
