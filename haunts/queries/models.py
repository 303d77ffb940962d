"""Queries that train and apply models.

Queries that persist output write under ``root``, which defaults to a new folder in the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from haunts.jobs import etl, serving, training
from haunts.models import (
    blend,
    evaluation,
    fold_in,
    implicit,
    recommendations,
    revisit,
    segments,
    splits,
)
from haunts.models.factors import FactorModel
from haunts.models.grid_search import FOLDS, Grid
from haunts.operators.checkins import home_cells, venue_cells
from haunts.operators.cohorts import most_active_users
from haunts.operators.interactions import (
    interactions,
    select_rated_pairs,
    visited_pairs,
)
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize_all
from haunts.queries.friends import network_from_sources
from haunts.session import run_concurrently
from haunts.sources.tables import Sources, read_parquet_sources
from haunts.sources.warehouse import Warehouse

# Models evaluated on a temporal split are trained on check-ins before this time.
TRAIN_CUTOFF = datetime(2023, 10, 1)


def train_test_split(
    spark: SparkSession, folder: str, seed: int = splits.SEED
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the rated pairs."""
    return splits.train_test_split(
        _load_rated_pairs(read_parquet_sources(spark, folder)), seed
    )


def training_job(
    spark: SparkSession, folder: str, root: str | None = None, seed: int = splits.SEED
) -> DataFrame:
    """Publish the interaction matrix, train and save the rating model on it, and report its held-out error."""
    warehouse = Warehouse(spark, root)
    etl.publish_interactions(read_parquet_sources(spark, folder), warehouse)
    return training.run_training(warehouse, warehouse.model_folder, seed)


def factor_model_store(
    spark: SparkSession, folder: str, root: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Fit and save a factor model on all rated pairs, then reload its factors as a serving job would."""
    model_folder = Warehouse(spark, root).model_folder
    FactorModel.fit(_load_rated_pairs(read_parquet_sources(spark, folder))).save(
        model_folder, overwrite
    )
    return FactorModel.load(spark, model_folder).table()


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the training split and return every rated pair with its split and prediction."""
    _, predictions = evaluation.fit_with_holdout(
        _load_rated_pairs(read_parquet_sources(spark, folder))
    )
    return predictions


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating model's RMSE on the training and holdout splits."""
    return evaluation.errors_by_split(holdout_predictions(spark, folder))


def model_grid_search(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    grid: Grid = Grid(),
    folds: int = FOLDS,
    seed: int = splits.SEED,
) -> DataFrame:
    """Cross-validate rank, iterations and regularisation, and save a model fitted with the best hyperparameters."""
    pairs = _load_rated_pairs(read_parquet_sources(spark, folder))
    return training.run_tuning(
        pairs, Warehouse(spark, root).model_folder, grid, folds, seed
    )


def new_user_fold_in(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    since: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Save a model trained on users active before ``since``, fold in newer users, and predict their ratings."""
    tables = read_parquet_sources(spark, folder)
    model_folder = Warehouse(spark, root).model_folder
    pairs, new_users = materialize_all(
        _load_rated_pairs(tables), fold_in.find_new_users(tables.checkins, since)
    )
    FactorModel.fit(lookup_join(pairs, new_users, "user_id", "anti")).save(
        model_folder, overwrite=True
    )
    new_user_pairs = lookup_join(pairs, new_users, "user_id", "semi")
    training.add_new_users(new_user_pairs, model_folder)
    return (
        FactorModel.load(spark, model_folder)
        .predict(new_user_pairs)
        .filter(isnotnull("prediction"))
    )


def cohort_venue_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's top 1000 venues for each of the ten most active users."""
    tables = read_parquet_sources(spark, folder)
    cohort = most_active_users(tables.users, tables.checkins)
    return recommendations.best_venues(
        FactorModel.fit(_load_rated_pairs(tables)), cohort=cohort
    )


def cohort_candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the cohort's candidates into one nested list per user, suitable for a key-value store."""
    return recommendations.nest_recommendations(cohort_venue_candidates(spark, folder))


def local_recommendations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the tables, train the model, and serve each user's top 1000 venues filtered to their home cell."""
    tables = read_parquet_sources(spark, folder)
    warehouse = Warehouse(spark, root)
    run_concurrently(
        spark,
        lambda: training_job(spark, folder, warehouse.root.path),
        lambda: etl.publish_profiles(tables, warehouse),
        lambda: etl.publish_venue_cells(tables, warehouse),
    )
    return serving.serve_local_recommendations(warehouse, warehouse.model_folder)


def home_cell_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's top ten unvisited venues in each user's home cell."""
    tables = read_parquet_sources(spark, folder)
    model = FactorModel.fit(_load_rated_pairs(tables))
    visited = visited_pairs(tables.checkins)
    return recommendations.home_cell_recommendations(
        model, home_cells(tables.users), venue_cells(tables.venues), visited
    )


def hybrid_recommendations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish one serving list per user: friend-based recommendations, then model-based, then popular venues."""
    tables = read_parquet_sources(spark, folder)
    warehouse = Warehouse(spark, root)
    network = network_from_sources(tables)
    serving.publish_serving_lists(
        warehouse,
        FactorModel.fit(network.opinions),
        network,
        tables.users,
        tables.venues,
    )
    return warehouse.serving_lists.read()


def ranking_quality(
    spark: SparkSession, folder: str, cut: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Evaluate each user's top ten local recommendations against their visits after the cutoff."""
    tables = read_parquet_sources(spark, folder)
    return evaluation.ranking_quality(
        tables.users, tables.venues, tables.checkins, tables.ratings, cut
    )


def implicit_visit_model(
    spark: SparkSession, folder: str, cut: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Recommend ten unvisited venues per user, using only visit counts as implicit feedback."""
    return implicit.implicit_recommendations(
        read_parquet_sources(spark, folder).checkins, cut
    )


def learned_friend_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least-squares weights for the friends' mean rating and the user's own mean rating."""
    return blend.fit_blend(
        blend.build_blend_examples(
            network_from_sources(read_parquet_sources(spark, folder))
        )
    )


def revisit_model(
    spark: SparkSession, folder: str, cut: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the probability of a revisit within 90 days for each visited user-venue pair."""
    return revisit.predict_revisits(read_parquet_sources(spark, folder).checkins, cut)


def profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight segments by activity, venue diversity, rating level and social connectivity."""
    tables = read_parquet_sources(spark, folder)
    features = segments.build_profile_features(
        tables.users, tables.checkins, tables.ratings, tables.socialgraph
    )
    return segments.assign_segments(features)


def _load_rated_pairs(tables: Sources) -> DataFrame:
    return select_rated_pairs(interactions(tables.checkins, tables.ratings))
