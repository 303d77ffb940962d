"""Tests for the rating model: held-out accuracy, persistence, tuning and new-user fold-in."""

import itertools
import logging

import numpy as np
import pytest
from haunts.models.factors import FactorModel, ALSSettings
from haunts.models.kernels import least_squares
from haunts.models.splits import train_test_split
from haunts.plans.scratch import materialize
from haunts.queries import models
from haunts.queries.common_sql import BASE_CTES
from tests.support import assert_tables_equal, run_sql, tuples

RATED_PAIRS_SQL = (
    f"{BASE_CTES} SELECT user_id, venue_id, rating FROM pairs WHERE rating IS NOT NULL"
)


@pytest.fixture(scope="module")
def pairs(spark, medium_folder):
    return materialize(models.train_test_split(spark, medium_folder).drop("split"))


def solve_nnls_brute_force(samples, targets, reg_param):
    def fit(support):
        masked_samples = samples * support
        return np.linalg.solve(
            masked_samples.T @ masked_samples + reg_param * np.eye(len(support)),
            masked_samples.T @ targets,
        )

    solutions = (
        fit(np.array(support))
        for support in itertools.product([0, 1], repeat=samples.shape[1])
    )
    return min(
        (x for x in solutions if (x >= 0).all()),
        key=lambda x: np.sum((samples @ x - targets) ** 2) + reg_param * x @ x,
    )


def test_split_is_complete_proportional_and_independent_of_partitioning(
    pairs, medium_folder
):
    assert_tables_equal(pairs, run_sql(medium_folder, RATED_PAIRS_SQL))
    split = tuples(train_test_split(pairs))
    assert (
        abs(sum(row[-1] == "test" for row in split) - len(split) / 5)
        <= 2 * len(split) ** 0.5
    )
    assert split == tuples(train_test_split(pairs.repartition(7, "rating")))
    assert split != tuples(train_test_split(pairs, seed=1))


def test_stored_factors_fit_ratings_with_low_rmse(spark, pairs, medium_folder):
    factors = {
        (kind, id_): vector
        for kind, id_, vector in tuples(models.factor_model_store(spark, medium_folder))
    }
    rows = tuples(pairs)
    errors = [
        np.dot(factors["user", user], factors["venue", venue]) - rating
        for user, venue, rating in rows
    ]
    assert np.sqrt(np.mean(np.square(errors))) < np.std([row[2] for row in rows]) / 2


def test_split_ratio_holds_for_each_high_volume_user_and_venue(spark):
    split_df = train_test_split(
        spark.range(1_000_000).selectExpr(
            "id % 1000 AS user_id", "id div 1000 AS venue_id"
        )
    )
    for key_col in ("user_id", "venue_id"):
        counts = [
            count
            for _, count in split_df.where("split = 'test'")
            .groupBy(key_col)
            .count()
            .collect()
        ]
        assert (
            len(counts) == 1000
            and np.abs(np.subtract(counts, 200)).max() <= 2 * 1000**0.5
        )


def test_factors_are_non_negative_and_preserve_original_ids(spark, odd_folder):
    factors = tuples(models.factor_model_store(spark, odd_folder))
    rated_pairs = tuples(run_sql(odd_folder, RATED_PAIRS_SQL))
    assert [row[:2] for row in factors] == sorted(
        {key for u, v, _ in rated_pairs for key in (("user", u), ("venue", v))}
    )
    features = np.array([row[2] for row in factors])
    assert features.shape[1] == 10
    assert np.isfinite(features).all() and (features >= 0).all()


def test_training_job_logs_rmse_and_overwrites_model(
    spark, odd_folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "haunts"):
        for seed in (1, 2):
            report = models.training_job(spark, odd_folder, str(tmp_path), seed).first()
    assert str(report.rmse) in caplog.text
    assert FactorModel.load(spark, str(tmp_path / "rating_model")).settings.seed == 2


@pytest.mark.parametrize("sample_count", [1, 3, 20])
def test_solver_finds_non_negative_optimum(sample_count):
    rng = np.random.default_rng(0)
    samples = rng.normal(0.3, 1, (40, sample_count, 6))
    targets = rng.normal(1, 2, (40, sample_count))
    actual = least_squares.solve_normal_equations(
        samples.mT @ samples, np.vecmat(targets, samples), np.full(40, 0.05)
    )
    expected = [solve_nnls_brute_force(a, y, 0.05) for a, y in zip(samples, targets)]
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


def test_solver_raises_when_it_does_not_converge(monkeypatch):
    monkeypatch.setattr(least_squares, "_ATTEMPTS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        least_squares.solve_normal_equations(
            np.eye(2)[None], np.array([[1.0, -1.0]]), np.ones(1)
        )


def test_fold_in_predicts_new_user_ratings_with_low_rmse(spark, medium_folder):
    predictions_pdf = models.new_user_fold_in(spark, medium_folder).toPandas()
    expected_sql = f"""{BASE_CTES}, rated AS (SELECT user_id, venue_id, rating FROM pairs WHERE rating IS NOT NULL),
        newcomers AS (SELECT user_id FROM timed GROUP BY ALL HAVING min(created_at) >= '2023-07-01')
        FROM rated SEMI JOIN newcomers USING (user_id)
        WHERE venue_id IN (SELECT venue_id FROM rated ANTI JOIN newcomers USING (user_id))"""
    assert sorted(
        zip(predictions_pdf.user_id, predictions_pdf.venue_id, predictions_pdf.rating)
    ) == tuples(run_sql(medium_folder, expected_sql))
    assert (
        np.sqrt(np.mean((predictions_pdf.prediction - predictions_pdf.rating) ** 2))
        < 0.8 * predictions_pdf.rating.std()
    )
