"""Queries on venue traffic, proximity and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haunts.operators import nearby, similarity, sketches, venues
from haunts.sources.tables import read_parquet_sources
from haunts.sources.warehouse import Warehouse


def venue_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's traffic, repeat visitor count, mean rating and rank within its cell."""
    tables = read_parquet_sources(spark, folder)
    return venues.build_venue_profiles(tables.venues, tables.checkins, tables.ratings)


def venue_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transition counts and probabilities from each venue to the next one visited."""
    return venues.compute_venue_transitions(
        read_parquet_sources(spark, folder).checkins
    )


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most popular unvisited venues in each cold-start user's home cell."""
    tables = read_parquet_sources(spark, folder)
    return venues.recommend_for_cold_start(
        tables.users, tables.venues, tables.checkins, tables.ratings
    )


def nearest_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten venues nearest each user's home, within 20 km."""
    tables = read_parquet_sources(spark, folder)
    return nearby.find_nearest_venues(tables.users, tables.venues)


def venue_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster venues into districts by spatial density."""
    return nearby.cluster_venues(read_parquet_sources(spark, folder).venues)


def similar_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar venues for each venue, based on shared visitors."""
    return similarity.find_similar_venues(read_parquet_sources(spark, folder).checkins)


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of users whose visited venues largely overlap, whether or not they are friends."""
    return similarity.find_similar_users(read_parquet_sources(spark, folder).checkins)


def approx_cell_visitors(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store a visitor sketch per cell and month, then use them to estimate distinct visitors and all rollups."""
    tables = read_parquet_sources(spark, folder)
    summaries = Warehouse(spark, root).visitor_summaries
    summaries.publish(sketches.visitor_summaries(tables.checkins, tables.venues))
    return sketches.estimate_visitors(summaries.read())
