"""Queries for friend-based recommendations and rating similarity between friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from haunts.operators import closeness, friend_venues, friend_visits
from haunts.operators.network import FriendNetwork, build_friend_network
from haunts.operators.travel import compute_median_hop_distance
from haunts.plans.ordering import get_result_page
from haunts.sources.tables import Sources, read_parquet_sources


def network_from_sources(tables: Sources) -> FriendNetwork:
    """Build the friend network from the source tables."""
    return build_friend_network(
        tables.users, tables.checkins, tables.ratings, tables.socialgraph
    )


def friend_venue_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate friends' ratings and visit counts per user and venue."""
    return friend_venues.friend_venue_signal(
        network_from_sources(read_parquet_sources(spark, folder))
    )


def friend_venue_ranking(
    spark: SparkSession, folder: str, k: int | None = None
) -> DataFrame:
    """Rank venues per user by friends' ratings blended with the user's own, keeping the top ``k`` if given."""
    return friend_venues.friend_venue_ranking(
        network_from_sources(read_parquet_sources(spark, folder)), k=k
    ).drop("friend_visits")


def visit_weighted_friend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank venues per user, weighting each friend's rating by their visit count."""
    return friend_venues.friend_venue_ranking(
        network_from_sources(read_parquet_sources(spark, folder)), say="visit"
    )


def recommendation_page(
    spark: SparkSession, folder: str, size: int = 100, offset: int = 100
) -> DataFrame:
    """Return a deterministic page of all friend-based recommendations, ordered by user and descending score."""
    scores = friend_venues.friend_venue_scores(
        network_from_sources(read_parquet_sources(spark, folder))
    ).drop("friend_visits")
    return get_result_page(scores, ["user_id", desc("score"), "venue_id"], size, offset)


def local_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten unvisited venues in each user's home cell, ranked by friends' ratings."""
    tables = read_parquet_sources(spark, folder)
    return friend_venues.local_friend_suggestions(
        network_from_sources(tables), tables.users, tables.venues
    )


def suggestions_within_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the friend-based ranking to venues within each user's median hop distance of home."""
    tables = read_parquet_sources(spark, folder)
    median_hops = compute_median_hop_distance(tables.checkins, tables.venues)
    return friend_venues.suggestions_within_reach(
        network_from_sources(tables), tables.users, tables.venues, median_hops
    )


def closest_friends_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten unvisited venues per user, weighting friends by rating similarity."""
    return friend_venues.closest_friends_suggestions(
        network_from_sources(read_parquet_sources(spark, folder))
    )


def friend_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each user's friends by rating agreement on shared venues, weighted by the friend's visit count."""
    return closeness.friend_closeness(
        network_from_sources(read_parquet_sources(spark, folder))
    ).drop("shared_venues")


def friend_closeness_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each user's friends by symmetric rating agreement, counting each shared venue once."""
    return closeness.friend_closeness(
        network_from_sources(read_parquet_sources(spark, folder)), per="venue"
    )


def friend_led_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each user's first visit to a venue comes shortly after a friend's visit."""
    tables = read_parquet_sources(spark, folder)
    return friend_visits.friend_led_visits(
        tables.users, tables.checkins, tables.socialgraph
    )
