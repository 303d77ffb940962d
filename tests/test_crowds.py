"""Test that skew optimizations for heavy users, graph hubs and dense areas match brute-force results exactly."""

import math
import random
from collections import Counter

import pytest

from haunts.operators import similarity
from haunts.operators.friend_suggestions import friend_suggestions
from haunts.operators.similarity import find_similar_venues
from haunts.plans.scratch import _ScratchTable
from haunts.plans.spatial import CubeIndex
from haunts.queries import graph_sql, venues, venues_sql
from haunts.sources.tables import read_parquet_sources
from tests.support import (
    assert_tables_equal,
    physical_plan,
    run_sql,
    tuples,
    write_sources,
)


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write skewed sources: three users visit most venues and link to most users; the rest are near-duplicates."""
    rng = random.Random(2)
    visits = [
        (user, venue) for user in range(3) for venue in range(300) if rng.random() < 0.8
    ]
    visits += [
        (user, venue)
        for user in range(3, 200)
        for venue in range(6)
        if rng.random() < 0.7
    ]
    visits += [(rng.randrange(200), rng.randrange(300)) for _ in range(300)]
    hub_edges = [
        edge
        for hub in range(3)
        for user in range(200)
        for edge in ((hub, user), (user, hub))
    ]
    edges = [edge for edge in hub_edges if rng.random() < 0.7]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(300)]

    def sample_points(count, latitude, longitude, stddev):
        points = (
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        )
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    locations = (
        sample_points(900, 0, 180, 0.004)
        + sample_points(60, 0.1, 179.9, 1e-9)
        + sample_points(200, 0, 180, 0.15)
    )
    locations += [(0.02, 180.0)] * 30
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        users=[
            (n, *home)
            for n, home in enumerate(
                sample_points(100, 0, 180, 0.003) + sample_points(100, 0, 180, 0.25)
            )
        ],
        venues=[
            (n, *location)
            for n, location in enumerate(rng.sample(locations, len(locations)))
        ],
        checkins=[(n, *visit, None, None, None) for n, visit in enumerate(visits)],
        socialgraph=edges,
    )


@pytest.mark.parametrize(
    ("tables", "long_history"), [("crowded_folder", 50), ("odd_folder", 10)]
)
def test_similar_venues_with_heavy_users(spark, request, tables, long_history):
    folder = request.getfixturevalue(tables)
    actual = find_similar_venues(
        read_parquet_sources(spark, folder).checkins, long_history=long_history
    )
    assert_tables_equal(actual, run_sql(folder, venues_sql.SIMILAR_VENUES))


@pytest.mark.parametrize(
    ("tables", "crowd"), [("crowded_folder", 50), ("odd_folder", 4)]
)
def test_friend_suggestions_through_hubs(spark, request, tables, crowd):
    folder = request.getfixturevalue(tables)
    sources = read_parquet_sources(spark, folder)
    actual = friend_suggestions(
        sources.users, sources.checkins, sources.socialgraph, crowd=crowd
    )
    assert_tables_equal(actual, run_sql(folder, graph_sql.FRIEND_SUGGESTIONS))


def test_skewed_star_graph_does_not_materialize_all_two_hop_paths(
    spark, tmp_path, monkeypatch
):
    scratch_dfs = []
    original_fill = _ScratchTable.fill
    monkeypatch.setattr(
        _ScratchTable,
        "fill",
        lambda *args: scratch_dfs.append(df := original_fill(*args)) or df,
    )
    edges = [(0, followee) for followee in range(1, 1001)] + [
        (follower, 0) for follower in range(1001, 6001)
    ]
    folder = write_sources(
        tmp_path, users=[(n, None, None) for n in range(6001)], socialgraph=edges
    )
    sources = read_parquet_sources(spark, folder)
    actual = friend_suggestions(sources.users, sources.checkins, sources.socialgraph)
    assert tuples(actual) == [
        (follower, n, 1, 0, n) for follower in range(1001, 6001) for n in range(1, 11)
    ]
    assert max(scratch_df.count() for scratch_df in scratch_dfs) < 500_000


def test_many_heavy_users_generate_fewer_pairs_than_brute_force(
    spark, tmp_path, monkeypatch
):
    pair_dfs = []
    original_count = similarity._count_both_ways
    monkeypatch.setattr(
        similarity,
        "_count_both_ways",
        lambda df, pair: pair_dfs.append(df) or original_count(df, pair),
    )
    rng = random.Random(0)
    visits = [
        (user, venue)
        for user in range(16)
        for venue in range(300)
        if rng.random() < 0.5
    ]
    visits += [
        (user, user % 10 * 30 + venue)
        for user in range(16, 416)
        for venue in rng.sample(range(30), 25)
    ]
    folder = write_sources(
        tmp_path,
        checkins=[(n, *visit, None, None, None) for n, visit in enumerate(visits)],
    )
    actual = find_similar_venues(
        read_parquet_sources(spark, folder).checkins, long_history=50
    )
    assert_tables_equal(actual, run_sql(folder, venues_sql.SIMILAR_VENUES))
    brute_force_count = sum(
        math.comb(n_venues, 2)
        for n_venues in Counter(user for user, _ in visits).values()
    )
    assert sum(df.count() for df in pair_dfs) < brute_force_count / 2


def test_similar_users_with_many_identical_venue_sets(spark, crowded_folder):
    assert_tables_equal(
        venues.similar_users(spark, crowded_folder),
        run_sql(crowded_folder, venues_sql.SIMILAR_USERS),
    )


def test_nearest_venues_in_dense_area_on_date_line(spark, crowded_folder):
    assert_tables_equal(
        venues.nearest_venues(spark, crowded_folder),
        run_sql(crowded_folder, venues_sql.NEAREST_VENUES),
    )


def test_venue_districts_in_dense_area_on_date_line(spark, crowded_folder):
    assert_tables_equal(
        venues.venue_districts(spark, crowded_folder),
        run_sql(crowded_folder, venues_sql.VENUE_DISTRICTS),
    )


def test_nearest_venues_generates_few_candidates_per_user(spark, tmp_path, monkeypatch):
    def search_spy(index, probes, prune):
        return original_search(
            index, probes, lambda pairs: candidate_dfs.append(pairs) or prune(pairs)
        )

    candidate_dfs = []
    original_search = CubeIndex.search
    rng = random.Random(0)
    monkeypatch.setattr(CubeIndex, "search", search_spy)
    points = [(n, rng.gauss(50, 0.03), rng.gauss(9, 0.03)) for n in range(3_100)]
    folder = write_sources(tmp_path, users=points[:100], venues=points[100:])
    assert_tables_equal(
        venues.nearest_venues(spark, folder), run_sql(folder, venues_sql.NEAREST_VENUES)
    )
    assert sum(pairs.count() for pairs in candidate_dfs) < 100 * 50


def test_many_venue_pairs_are_generated_and_aggregated_in_one_stage(
    spark, crowded_folder, monkeypatch
):
    monkeypatch.setattr(similarity, "PAIRS_PER_PART", 10_000)
    monkeypatch.setattr(similarity, "BUSY_VENUE", 100)
    actual = find_similar_venues(read_parquet_sources(spark, crowded_folder).checkins)
    (pair_stage,) = (
        stage
        for stage in physical_plan(actual).split("Exchange")
        if "inline(arrays_zip" in stage
    )
    assert pair_stage.count("HashAggregate") == 2
    assert_tables_equal(actual, run_sql(crowded_folder, venues_sql.SIMILAR_VENUES))


def test_dissimilar_users_are_pruned_before_exact_comparison(
    spark, tmp_path, monkeypatch
):
    candidate_dfs = []
    original_common_items = similarity.common_items
    rng = random.Random(0)
    monkeypatch.setattr(
        similarity,
        "common_items",
        lambda *args: candidate_dfs.append(args[0]) or original_common_items(*args),
    )
    histories = [rng.sample(range(200), 30) for _ in range(100)] + [
        range(30),
        range(10, 40),
    ]
    visits = [
        (user, venue) for user, history in enumerate(histories) for venue in history
    ]
    folder = write_sources(
        tmp_path,
        checkins=[(n, *visit, None, None, None) for n, visit in enumerate(visits)],
    )
    assert tuples(venues.similar_users(spark, folder)) == [(100, 101, 20, 0.5)]
    assert candidate_dfs[0].count() < 10
