"""Test that sketch-based estimates stay within their error bounds and all other columns match exactly."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from haunts.operators.sketches import approx_profile_percentiles
from haunts.queries import venues, venues_sql
from tests.support import run_sql, tuples

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["odd_folder", "medium_folder"]
)


def assert_estimates_within_tolerance(actual, expected, n_estimated_columns):
    actual, expected = tuples(actual), tuples(expected)
    assert [row[:-n_estimated_columns] for row in actual] == [
        row[:-n_estimated_columns] for row in expected
    ]
    estimates, exact_values = (
        np.array([row[-n_estimated_columns:] for row in rows])
        for rows in (actual, expected)
    )
    assert (
        np.abs(estimates - exact_values) <= np.maximum(0.05 * exact_values, 2)
    ).all()


@parametrize_datasets
def test_approx_cell_visitors_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_estimates_within_tolerance(
        venues.approx_cell_visitors(spark, folder),
        run_sql(folder, venues_sql.EXACT_CELL_VISITORS),
        1,
    )


def test_long_history_percentiles_are_within_rank_error(spark):
    count = 1_000_003
    rank = (col("id") * 7919 % count + 1).cast("double")
    visits = spark.range(count, numPartitions=8).withColumns(
        {"user_id": lit(1), "dst": rank, "rating": rank}
    )
    actual = approx_profile_percentiles(visits).first()
    assert (actual.dst_count, actual.rating_count) == (count, count)
    for estimate, quantile in (
        (actual.median_dst, 0.5),
        (actual.median_rating, 0.5),
        (actual.p95_rating, 0.95),
    ):
        assert estimate.is_integer()
        assert abs(estimate - math.ceil(quantile * count)) <= count / 10_000
