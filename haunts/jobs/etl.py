"""ETL job that snapshots the five source tables and publishes the derived datasets."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, count, lit

from haunts.operators.checkins import enrich_checkins, find_heavy_users, add_geo_cells
from haunts.operators.interactions import (
    PAIR_KEY,
    build_interaction_matrix,
    add_checkin_ratings,
)
from haunts.operators.profiles import (
    PAGE_SIZE,
    link_sizes,
    iter_linked_profile_batches,
    build_user_profiles,
)
from haunts.plans.scratch import materialize, scratch_scope
from haunts.session import overridden, run_concurrently, shuffle_cleanup
from haunts.sources.tables import Sources
from haunts.sources.warehouse import Warehouse

LOGGER = logging.getLogger(__name__)


def run_etl(sources: Sources, warehouse: Warehouse) -> None:
    """Snapshot the sources and publish every dataset from the snapshots, so each source is read only once.

    Each dataset overwrites its previous output, so the job is safe to rerun, even after an interruption.
    """
    raw = snapshot_sources(sources, warehouse)
    with scratch_scope(), shuffle_cleanup(warehouse.spark):
        visits = _load_rated_visits(raw)
        matrix = visits.select(
            *PAIR_KEY, "v_gh4", "total_venue_chk", "rating"
        ).dropDuplicates([*PAIR_KEY, "v_gh4"])
        run_concurrently(
            warehouse.spark,
            partial(publish_linked_profiles, raw, warehouse, visits=visits),
            partial(publish_interactions, raw, warehouse, matrix),
            partial(publish_venue_cells, raw, warehouse),
        )
    LOGGER.info("Published all datasets under %s", warehouse.root.path)


def snapshot_sources(
    sources: Sources, warehouse: Warehouse, mode: str = "overwrite"
) -> Sources:
    """Copy each table unchanged to ``raw/<table>`` using the given Spark save mode, and return the snapshots."""
    copy_tasks = (
        partial(warehouse.raw(name).publish, df, mode)
        for name, df in sources.by_name().items()
    )
    run_concurrently(warehouse.spark, *copy_tasks)
    return warehouse.raw_sources()


def publish_venue_cells(sources: Sources, warehouse: Warehouse) -> None:
    """Publish the venues with the geohash cells used to match local recommendations."""
    warehouse.venues.publish(add_geo_cells(sources.venues))


def publish_interactions(
    sources: Sources, warehouse: Warehouse, matrix: DataFrame | None = None
) -> None:
    """Publish the user-venue interaction matrix used to train the rating model, and the check-in ids it includes.

    Pass ``matrix`` if it can be derived from an already computed result.
    """
    matrix = (
        build_interaction_matrix(sources.checkins, sources.venues, sources.ratings)
        if matrix is None
        else matrix
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.interactions.publish, matrix),
        partial(warehouse.counted_checkins.publish, sources.checkins.select("id")),
    )


def publish_profiles(
    sources: Sources,
    warehouse: Warehouse,
    page_size: int = PAGE_SIZE,
    visits: DataFrame | None = None,
) -> None:
    """Publish nested user profiles by descending check-in count. Pass the rated ``visits`` if already materialized."""
    with scratch_scope():
        visits = _load_rated_visits(sources) if visits is None else visits
        warehouse.profiles.publish(
            build_user_profiles(sources.users, visits, sources.socialgraph, page_size)
        )


def publish_linked_profiles(
    sources: Sources,
    warehouse: Warehouse,
    page_size: int = PAGE_SIZE,
    visits: DataFrame | None = None,
) -> None:
    """Publish the user profiles, then the linked profiles that embed friends' histories."""
    with scratch_scope(), shuffle_cleanup(warehouse.spark):
        publish_profiles(sources, warehouse, page_size, visits)
        batches = iter_linked_profile_batches(
            warehouse.profiles.read(), sources.socialgraph, page_size
        )
        warehouse.linked_profiles.publish_waves(batches)


def summarize_published(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics per user from the published profiles, interaction matrix and linked profiles."""
    profile_stats = (
        warehouse.profiles.read()
        .groupBy("user_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("u_gh4", "total_chk", "distinct_chk")
            ),
            coalesce(F.sum(array_size("friends")), lit(0)).alias("friend_count"),
        )
    )
    ratings = warehouse.interactions.read().groupBy("user_id")
    ratings = ratings.agg(
        count("rating").alias("rated_venues"), avg("rating").alias("mean_rating")
    )
    return profile_stats.join(ratings, "user_id").join(
        warehouse.linked_profiles.summarize(link_sizes), "user_id"
    )


def _load_rated_visits(sources: Sources) -> DataFrame:
    """Materialize the fact table with ratings. The join reuses the visits' partitioning, except for skewed users."""

    def build_visits(user_filter: Column, co_partition: bool) -> DataFrame:
        visits = enrich_checkins(sources.checkins.filter(user_filter), sources.venues)
        return add_checkin_ratings(
            visits, sources.ratings.filter(user_filter), co_partition
        )

    heavy_users = find_heavy_users(
        sources.checkins.select("user_id").union(sources.ratings.select("user_id"))
    )
    visits = build_visits(~heavy_users.contains("user_id"), co_partition=True)
    if heavy_users:
        visits = visits.unionByName(
            build_visits(heavy_users.contains("user_id"), co_partition=False)
        )
    with overridden(
        visits.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return materialize(visits)
