"""Fitting and scoring factor models keep vector replication low."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, udf

from haunts.models import factors, fold_in
from haunts.plans.locality import propagate_locality_labels
from haunts.plans.scratch import materialize
from haunts.queries import models
from haunts.session import overridden
from tests.support import assert_tables_equal, physical_plan, tuples


def test_users_and_venues_in_same_town_share_a_block(spark):
    visits_df = spark.range(20_000).selectExpr(
        "id div 10 user_id", "id div 200 * 15 + pmod(hash(id), 15) venue_id"
    )
    pairs_df = materialize(visits_df.distinct())
    num_blocks = 12
    index_df = materialize(factors.build_id_index(pairs_df, blocks=num_blocks))
    assert index_df.select("kind", "index").distinct().count() == index_df.count()
    rows = (
        factors.with_indexes(pairs_df, index_df)
        .select(col("user") % num_blocks, col("venue") % num_blocks)
        .collect()
    )
    assert len(rows) == pairs_df.count()
    assert sum(
        user_block == venue_block for user_block, venue_block in rows
    ) > 0.85 * len(rows)
    assert (
        max(
            sum(user_block == block for user_block, _ in rows)
            for block in range(num_blocks)
        )
        < 1.2 * len(rows) / num_blocks
    )


def test_checkpoint_interval_decreases_with_rank_to_free_shuffle_files(spark):
    estimators = (
        factors.ALSSettings(rank=rank).estimator(spark, 1_000)
        for rank in (2, 10, 50, 100, 500)
    )
    assert [estimator.getCheckpointInterval() for estimator in estimators] == [
        10,
        10,
        2,
        1,
        1,
    ]


def test_block_count_grows_only_when_blocks_reach_capacity(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "1000"}):
        small, medium, large = (
            factors.choose_num_blocks(spark, num_pairs)
            for num_pairs in (1_000_000, 40_000_000, 960_000_000)
        )
    assert small == medium <= max(spark.sparkContext.defaultParallelism, 12)
    assert large % small == 0 and 240 <= large < 240 + small


def test_block_assignment_preserves_locality_for_large_towns(spark):
    venue_expr = "id div 10000 * 1000 + floor(1000 * pow(pmod(hash(id), 10000) / 10000, 3)) venue_id"
    pairs_df = materialize(
        spark.range(120_000).selectExpr("id div 10 user_id", venue_expr).distinct()
    )
    users_df = (
        factors.build_id_index(pairs_df, blocks=12)
        .filter("kind = 'user'")
        .selectExpr("id div 1000", "index % 12")
    )
    counts = Counter(tuples(users_df))
    # Blocks are split by size, so even a contiguous town may span two of them.
    assert (
        sum(
            sum(sorted(counts[town, block] for block in range(12))[-2:])
            for town in range(12)
        )
        > 0.9 * 12_000
    )


def create_feature_vectors(spark, entity_type, count):
    return spark.range(count).selectExpr(
        f"id AS {entity_type}_id", "array(float(id + 1)) AS features"
    )


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts row evaluations."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)
    count_udf = udf(lambda: row_counter.add(1) is None, "boolean").asNondeterministic()
    return df.filter(count_udf()), row_counter


def test_indexed_pairs_drop_original_id_columns(spark):
    pairs_df = spark.range(6).selectExpr(
        "id % 2 AS user_id", "id div 2 AS venue_id", "double(id) AS rating"
    )
    indexed_df = factors.with_indexes(
        pairs_df, materialize(factors.build_id_index(pairs_df))
    )
    assert indexed_df.columns == ["rating", "user", "venue"]
    assert indexed_df.agg(*map(count_distinct, indexed_df.columns)).first() == (6, 2, 3)


def test_fold_in_partitions_by_user_before_summing_normal_equations(spark):
    model = factors.FactorModel(
        create_feature_vectors(spark, "user", 1),
        create_feature_vectors(spark, "venue", 3),
        factors.ALSSettings(rank=1),
    )
    user_factors_df = fold_in.fit_user_factors(
        model,
        spark.range(3).selectExpr("9 + id div 3 user_id", "id venue_id", "2D rating"),
    )
    assert (
        "Exchange hashpartitioning(user_id"
        in physical_plan(user_factors_df).split("partial_sum")[-1]
    )
    assert tuples(user_factors_df) == [(9, [pytest.approx(12 / 14.3)])]


def create_skewed_rated_pairs(spark):
    """Create skewed rated pairs where user 0 rates every venue and every user rates venue 0."""
    all_pairs_df = spark.range(6_000).selectExpr(
        "id div 60 user_id", "id % 60 venue_id", "double(id % 7) rating"
    )
    return materialize(
        all_pairs_df.filter(
            "user_id = 0 OR venue_id = 0 OR pmod(hash(user_id, venue_id), 30) = 0"
        )
    )


def test_label_propagation_does_not_shuffle_by_label(spark):
    for labels_df in propagate_locality_labels(create_skewed_rated_pairs(spark)):
        assert not re.search(
            r"Exchange hashpartitioning\(.*label", physical_plan(labels_df)
        )


@pytest.mark.parametrize("parts", [3, 70])
def test_label_propagation_matches_reference_regardless_of_partitioning(
    spark, as_if_large, parts
):
    def propagate_labels(nodes, edges):
        labels = {src: label for src, label, _ in nodes}
        votes = defaultdict(Counter)
        for src, dst in edges:
            votes[dst][labels[src]] += 1
        return sorted(
            (dst, max(zip(counts.values(), counts))[1], counts.total())
            for dst, counts in votes.items()
        )

    pairs_df = create_skewed_rated_pairs(spark)
    rows = tuples(pairs_df.select("user_id", "venue_id", F.hash("venue_id")))
    edges = [row[:2] for row in rows]
    user_labels = [
        (user, min(label for row_user, _, label in rows if row_user == user), 0)
        for user in range(100)
    ]
    for _ in range(2):
        user_labels = propagate_labels(
            propagate_labels(user_labels, edges), map(reversed, edges)
        )
    assert list(map(tuples, propagate_locality_labels(pairs_df, parts))) == [
        user_labels,
        propagate_labels(user_labels, edges),
    ]


def test_predict_in_blocks_matches_predict_for_hot_duplicate_unknown_and_null_ids(
    spark, as_if_large
):
    model = factors.FactorModel(
        create_feature_vectors(spark, "user", 90),
        create_feature_vectors(spark, "venue", 50),
        factors.ALSSettings(rank=1),
    )
    edge_cases_df = spark.sql(
        "VALUES (NULL, 0, 1D), (1, NULL, 1D), (NULL, NULL, 1D), (1, 0, NULL), (1, 0, NULL)"
    )
    pairs_df = materialize(create_skewed_rated_pairs(spark).union(edge_cases_df))
    assert_tables_equal(model.predict_in_blocks(pairs_df), model.predict(pairs_df))


def test_ranking_evaluation_shuffles_visits_and_ratings_once_each(
    spark, odd_folder, monkeypatch
):
    plans = []

    def fake_fit(pairs_df):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans.append(physical_plan(pairs_df))
        return factors.FactorModel(
            create_feature_vectors(spark, "user", 5),
            create_feature_vectors(spark, "venue", 5),
            factors.ALSSettings(rank=1),
        )

    monkeypatch.setattr(factors.FactorModel, "fit", fake_fit)
    models.ranking_quality(spark, odd_folder)
    assert [plan.count("Exchange") for plan in plans] == [2]
