"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from haunts.llm import jaccard, queries
from haunts.llm.components import connected_components
from haunts.llm.kernels.count_tree import RTreeNode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_from_rows,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force(texts, width, percent):
    """Return the shingle sets, the similar pairs, and the expected ``doc_id, n_shingles, component_id`` rows."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return (
        sets,
        pairs,
        sorted(
            (doc_id, len(sets[doc_id]), root)
            for doc_id, root in find_component_roots(sets, pairs).items()
        ),
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate edge cases, duplicates, near-threshold clusters, a chain of overlapping texts, and boilerplate-heavy texts."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\tWORDS ",
        "École",
        "école",
        *[generate_prose(1, 80)] * 30,
    ]
    texts += [generate_prose(2, 20_000), generate_prose(2, 19_000)]
    for seed in range(3, 7):
        texts += [
            apply_random_edits(generate_prose(seed, 40 * seed), rng, rng.randint(0, 7))
            for _ in range(40)
        ]
    texts += [
        " ".join(generate_prose(7, 500).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    texts += [
        f"{generate_prose(8, 60)} {generate_prose(100 + n, n % 12)}" for n in range(60)
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_LOAD", 8_000)
    monkeypatch.setattr(jaccard, "RARE_HOLDERS", 30)
    monkeypatch.setattr("haunts.llm.frames.MOST_BROADCAST_NUMBERS", -1)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_clusters_match_brute_force_across_blocks(spark, tiny_blocks, width, percent):
    texts = make_near_duplicate_texts()
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "component_id", "leader"
    )
    actual = jaccard.jaccard_clusters(
        documents.union(documents.filter("doc_id % 7 = 0")), width, percent / 100
    )
    assert tuples(actual) == brute_force(texts, width, percent)[2]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_blocks):
    texts = make_near_duplicate_texts()
    sets, similar_pairs, _ = brute_force(texts, 3, 85)
    pairs, membership = jaccard.jaccard_pairs(make_corpus(spark, texts), 3, 0.85)
    representatives = {
        doc_id: row.representative for doc_id, row in collect_by_id(membership).items()
    }
    assert all(sets[doc_id] == sets[representatives[doc_id]] for doc_id in texts)
    expected_pairs = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in similar_pairs
        if sets[a] != sets[b]
    }
    assert tuples(pairs) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_pairs
    )


def test_threshold_is_inclusive_and_first_document_is_kept(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
        None,
        "",
    ]
    deduplicated = jaccard.drop_near_duplicates(
        with_conflicting_columns(make_corpus(spark, texts), "component_id"), 1, 0.9
    )
    assert sorted(collect_by_id(deduplicated)) == [0, 2, 3, 4, 5]
    assert deduplicated.columns == ["doc_id", "text", "component_id", "odd.name"]


def test_duplicate_ids_use_largest_shingle_set(spark):
    long_text = generate_prose(1, 200)
    short_text = generate_prose(2, 150)
    rows = [
        (1, short_text),
        (2, f"{long_text} more"),
        (3, long_text),
        (3, generate_prose(3, 150)),
        *[(3, short_text)] * 50,
        (3, None),
    ]
    expected = brute_force(
        {1: short_text, 2: f"{long_text} more", 3: long_text}, 3, 90
    )[2]
    assert (
        tuples(jaccard.jaccard_clusters(make_corpus_from_rows(spark, rows), 3, 0.9))
        == expected
    )


def test_large_cluster_produces_about_one_edge_per_document(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_LOAD", 100_000)
    join = jaccard._SimilarityJoin.prepare(
        make_corpus(spark, [f"{generate_prose(1, 100)} own{n}" for n in range(2000)]),
        3,
        0.9,
    )
    edges = join.spanning_links().collect()
    assert len(edges) < 2100
    assert {tuple(edge) for edge in edges} == {(n, 0) for n in range(1, 2000)}


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard.jaccard_clusters(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_clusters(make_corpus(spark, []), threshold=0)


def test_rtree_prunes_leaves_without_missing_similar_pairs():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.poisson(3, (20, 32)), 40, axis=0) + (
        rng.random((800, 32)) < 0.1
    )
    is_candidate = np.zeros((800, 800), bool)
    for member_ids, query_ids in RTreeNode(points, np.arange(800)).search(
        points, np.arange(800), Fraction(9, 10)
    ):
        is_candidate[np.ix_(member_ids, query_ids)] = True
    is_similar = 10 * np.minimum(points, points[:, None]).sum(axis=2) >= 9 * np.maximum(
        points, points[:, None]
    ).sum(axis=2)
    assert is_candidate[is_similar].all() and is_candidate.mean() < 0.2


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [
        (max(pair), min(pair)) for pair in zip(nodes, nodes[1:]) if pair[0] != nodes[80]
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert tuples(actual) == sorted(
        entry
        for entry in find_component_roots(nodes, edges).items()
        if entry[0] != entry[1]
    )


def test_query_matches_brute_force(spark, small_folder):
    assert (
        tuples(queries.near_copy_classes(spark, small_folder))
        == brute_force(read_texts(small_folder), 3, 90)[2]
    )
