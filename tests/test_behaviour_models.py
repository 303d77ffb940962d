"""Test the visit, revisit, segment and blend models, including evaluation on held-out data."""

from collections import Counter

import numpy as np
import pytest

from haunts.models.blend import fit_blend
from haunts.models.segments import FEATURES, assign_segments
from haunts.queries import models, profiles_sql
from haunts.queries.common_sql import BASE_CTES
from tests.odd_world import generate_edge_case_tables
from tests.support import assert_tables_equal, run_sql, tuples, write_sources


def query_user_venue_pairs(folder, condition):
    return set(
        tuples(
            run_sql(
                folder,
                f"{BASE_CTES} SELECT user_id, venue_id FROM usable WHERE {condition}",
            )
        )
    )


def test_visit_model_outperforms_popularity_baseline_on_new_venues(
    spark, medium_folder
):
    train_pairs, test_pairs = (
        query_user_venue_pairs(medium_folder, f"created_at {op} '2023-10-01'")
        for op in ("<", ">=")
    )
    users = sorted({user for user, _ in train_pairs})
    actual = tuples(models.implicit_visit_model(spark, medium_folder))
    assert [row[:2] for row in actual] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    recommended = {(user, venue) for user, _, venue, _ in actual}
    assert len(recommended - train_pairs) == len(actual)

    venues_by_popularity = [
        venue
        for venue, _ in Counter(venue for _, venue in sorted(train_pairs)).most_common()
    ]
    baseline = {
        (user, venue)
        for user in users
        for venue in [v for v in venues_by_popularity if (user, v) not in train_pairs][
            :10
        ]
    }
    assert len(recommended & test_pairs) >= 1.5 * len(baseline & test_pairs)


def test_revisit_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, medium_folder
):
    pdf = models.revisit_model(spark, medium_folder).toPandas()
    n_positive = pdf.returned.sum()
    n_negative = (~pdf.returned).sum()
    auc = (
        pdf.probability.rank()[pdf.returned].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.7
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.05)


def test_revisit_probabilities_ignore_checkins_at_or_after_cutoff(
    spark, odd_folder, tmp_path
):
    actual = models.revisit_model(spark, odd_folder)
    expected_sql = f"""{BASE_CTES}
        SELECT user_id, venue_id, count(*) FILTER (created_at < '2023-10-01') AS visits,
               max(created_at) FILTER (created_at < '2023-10-01') AS last_visit,
               bool_or(created_at >= '2023-10-01' AND created_at < '2023-12-30') AS returned
        FROM usable GROUP BY ALL HAVING visits > 0"""
    assert_tables_equal(actual.drop("probability"), run_sql(odd_folder, expected_sql))

    tables = generate_edge_case_tables()
    tables["checkins"] += [
        (-n, *checkin[1:5], "2023-10-01")
        for n, checkin in enumerate(tables["checkins"])
    ]
    assert_tables_equal(
        models.revisit_model(spark, write_sources(tmp_path, **tables)).drop("returned"),
        actual.drop("returned"),
    )


def test_segment_features_are_derived_from_profiles(spark, odd_folder):
    expected_sql = f"""
        SELECT user_id, ln(total_chk) AS activity, distinct_chk / total_chk AS variety, median_rating,
               ln(1 + coalesce(len(friends), 0)) AS sociability
        FROM ({profiles_sql.USER_PROFILES}) WHERE median_rating IS NOT NULL"""
    assert_tables_equal(
        models.profile_segments(spark, odd_folder).drop("segment"),
        run_sql(odd_folder, expected_sql),
    )


def test_segments_are_compact(spark, medium_folder):
    pdf = models.profile_segments(spark, medium_folder).toPandas()
    points = pdf[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(8))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == pdf.segment) >= 0.95
    assert ((points - centroids[pdf.segment]) ** 2).sum() < 0.5 * (points**2).sum()


@pytest.mark.parametrize("activities", [[1.0], [0.1, 0.1, 0.1], [1.0, 1.0, 2.0]])
def test_identical_profiles_share_a_segment_in_small_datasets(spark, activities):
    profiles = spark.createDataFrame(
        [(activity, 0.5, 3.0, 0.0) for activity in activities], list(FEATURES)
    )
    labelled = assign_segments(profiles).distinct()
    assert (
        labelled.count()
        == labelled.select("segment").distinct().count()
        == len(set(activities))
    )


@pytest.mark.parametrize(
    ("features", "fit"),
    [
        ([(1, 1), (2, 1), (1, 3), (4, 4)], (1, 0.5, 0.25, 0)),
        ([(1, 1), (2, 5)], (None,) * 4),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], (None,) * 4),
        ([(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)], (None,) * 4),
    ],
)
def test_fit_blend_recovers_coefficients_unless_rank_deficient(spark, features, fit):
    rows = [
        (float(friend_mean), float(own_mean), 1 + friend_mean / 2 + own_mean / 4)
        for friend_mean, own_mean in features
    ]
    actual = fit_blend(
        spark.createDataFrame(rows, ["friend_mean", "own_mean", "rating"])
    ).first()
    assert tuple(actual) == pytest.approx((len(rows), *fit), abs=1e-6)
