"""Compare factor model recommendations with brute-force scoring of every user-venue pair."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from haunts.models.factors import FactorModel, ALSSettings
from haunts.queries import friends_sql, models
from haunts.queries.common_sql import BASE_CTES
from tests.odd_world import generate_edge_case_tables
from tests.support import run_sql, tuples, write_sources

USERS, VENUES = 60, 200

parametrize_block_sizes = pytest.mark.parametrize("slab_size", [1_000, 13])


@pytest.fixture(scope="module")
def world(spark):
    """Build a model from random factors with mixed signs and varied norms, with venues in three geohash cells or none."""
    rng = np.random.default_rng(0)
    user_factors, venue_factors = (
        np.float32(rng.normal(0.3, 1, (n, 4)) * rng.random((n, 1)))
        for n in (USERS, VENUES)
    )
    home_cells = [["aaaa", "bbbb", "cccc", "dddd", None][n % 5] for n in range(USERS)]
    venue_cells = [
        "cccc" if n < 3 else ["aaaa", "aaaa", "bbbb", None][n % 4]
        for n in range(VENUES)
    ]
    visited_pairs = {
        (user, venue)
        for user in range(USERS)
        for venue in range(VENUES)
        if user == 0 or rng.random() < 0.3
    }

    def create_df(key_col, value_col, values):
        return spark.createDataFrame(
            pa.table({key_col: range(len(values)), value_col: list(values)})
        )

    return SimpleNamespace(
        model=FactorModel(
            create_df("user_id", "features", user_factors),
            create_df("venue_id", "features", venue_factors),
            ALSSettings(rank=4),
        ),
        homes=create_df("user_id", "u_gh4", home_cells),
        cells=create_df("venue_id", "v_gh4", venue_cells),
        tried=spark.createDataFrame(
            pa.table(dict(zip(["user_id", "venue_id"], zip(*visited_pairs))))
        ),
        scores=user_factors @ venue_factors.T,
        is_untried=lambda user, venue: (user, venue) not in visited_pairs,
        is_local=lambda user, venue: home_cells[user] is not None
        and home_cells[user] == venue_cells[venue],
    )


def get_expected_top_k(scenario, k, *predicates):
    return [
        (user, rank, venue)
        for user, scores in enumerate(scenario.scores)
        for rank, venue in enumerate(
            [
                v
                for v in np.argsort(-scores)
                if all(predicate(user, v) for predicate in predicates)
            ][:k],
            1,
        )
    ]


def test_cohort_candidates_rank_all_rated_venues_for_each_known_user(spark, odd_folder):
    candidates_df = models.cohort_venue_candidates(spark, odd_folder)
    expected_sql = f"""{BASE_CTES}
        FROM (SELECT user_id FROM active ORDER BY total_chk DESC, user_id LIMIT 10),
             (SELECT DISTINCT venue_id FROM pairs WHERE rating IS NOT NULL)
        WHERE user_id IN (SELECT user_id FROM opinions)"""
    rows = tuples(candidates_df)
    assert sorted((user, venue) for user, _, venue, _ in rows) == tuples(
        run_sql(odd_folder, expected_sql)
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))


def test_home_cell_recommendations_exceed_mean_candidate_rating(spark, medium_folder):
    mean_ratings_sql = f"""{BASE_CTES}, liked AS (SELECT venue_id, avg(rating) AS mean FROM pairs GROUP BY ALL),
        local AS (SELECT h.id AS user_id, p.id AS venue_id FROM homes h JOIN places p USING (gh4))
        SELECT (SELECT avg(mean) FROM chosen JOIN liked USING (venue_id)), avg(mean)
        FROM local SEMI JOIN opinions USING (user_id) ANTI JOIN visited USING (user_id, venue_id)
        JOIN liked USING (venue_id)"""
    recommendations = models.home_cell_recommendations(spark, medium_folder).toArrow()
    recommended_mean, candidate_mean = (
        column[0].as_py()
        for column in run_sql(medium_folder, mean_ratings_sql, chosen=recommendations)
    )
    assert recommended_mean > candidate_mean


def test_hybrid_recommendations_merge_three_sources_in_priority_order(
    spark, odd_folder
):
    popular_sql = f"""{BASE_CTES}
        SELECT user_id, -(SELECT count(*) FROM visited v WHERE v.venue_id = local.venue_id) AS rank, venue_id
        FROM (SELECT h.id AS user_id, p.id AS venue_id FROM homes h JOIN places p USING (gh4)) local
        ANTI JOIN visited USING (user_id, venue_id) WHERE rank < 0"""
    sources = {
        "friends": run_sql(odd_folder, friends_sql.LOCAL_FRIEND_SUGGESTIONS),
        "model": models.home_cell_recommendations(spark, odd_folder).toArrow(),
        "popular": run_sql(odd_folder, popular_sql),
    }
    candidates_by_user = {}
    for source, candidates in sources.items():
        for user, _, venue in tuples(
            candidates.select(["user_id", "rank", "venue_id"])
        ):
            candidates_by_user.setdefault(user, {}).setdefault(venue, source)
    expected = [
        (user, rank, *candidate)
        for user in sorted(candidates_by_user)
        for rank, candidate in zip(range(1, 11), candidates_by_user[user].items())
    ]
    assert {row[-1] for row in expected} == set(sources)
    assert (
        tuples(models.hybrid_recommendations(spark, odd_folder).drop("u_gh4"))
        == expected
    )


def test_ranking_quality_counts_hits_without_temporal_leakage(
    spark, odd_folder, tmp_path
):
    results = tuples(models.ranking_quality(spark, odd_folder))
    first_visits_sql = f"""{BASE_CTES}
        SELECT user_id, list(venue_id ORDER BY venue_id) FILTER (is_new) AS new,
               list(venue_id) FILTER (NOT is_new) AS old
        FROM (SELECT user_id, venue_id, min(created_at) >= '2023-10-01' AS is_new FROM usable GROUP BY ALL)
        WHERE user_id IN (SELECT id FROM users) GROUP BY ALL HAVING new IS NOT NULL AND old IS NOT NULL"""
    for (user, new_venues, recommended, *metrics), expected in zip(
        results, tuples(run_sql(odd_folder, first_visits_sql)), strict=True
    ):
        hits = len(set(recommended) & set(new_venues))
        assert (user, new_venues) == expected[:2]
        assert len(set(recommended) - set(expected[2])) == len(recommended) <= 10
        assert metrics == [hits, hits / 10, hits / len(new_venues)]
    assert any(row[3] for row in results)

    tables = generate_edge_case_tables()
    tables["checkins"] += [
        (-n, *rating[:2], None, None, "2023-10-01")
        for n, rating in enumerate(tables["ratings"])
    ]
    rerun_recommendations = {
        row[0]: row[2]
        for row in tuples(
            models.ranking_quality(spark, write_sources(tmp_path, **tables))
        )
    }
    assert all(
        rerun_recommendations[user] == recommended
        for user, _, recommended, *_ in results
    )
