"""Queries on user travel patterns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haunts.operators import travel
from haunts.operators.cohorts import most_connected_users
from haunts.sources.tables import read_parquet_sources


def user_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's venue coordinates in visit order, along with their home coordinates."""
    tables = read_parquet_sources(spark, folder)
    return travel.build_user_trajectories(tables.users, tables.venues, tables.checkins)


def travel_map_for_period(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Return the paths of the ten most connected users within a period, as one map-ready row per user."""
    tables = read_parquet_sources(spark, folder)
    cohort = most_connected_users(tables.users, tables.checkins, tables.socialgraph)
    return travel.build_travel_maps(
        cohort, tables.users, tables.venues, tables.checkins, start, end
    )


def median_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's median distance between consecutive check-ins."""
    tables = read_parquet_sources(spark, folder)
    return travel.compute_median_hop_distance(tables.checkins, tables.venues)


def travel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's total distance, distinct cell count and maximum distance from home."""
    tables = read_parquet_sources(spark, folder)
    return travel.summarize_travel(tables.users, tables.venues, tables.checkins)


def away_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's trips more than 100 km from home."""
    tables = read_parquet_sources(spark, folder)
    return travel.find_away_trips(tables.users, tables.venues, tables.checkins)


def cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return origin-destination flows between geohash cells, aggregated over all trajectories."""
    tables = read_parquet_sources(spark, folder)
    return travel.compute_cell_flows(tables.venues, tables.checkins)


def impossible_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return consecutive check-ins that imply an impossible travel speed, a sign of spoofed visits."""
    tables = read_parquet_sources(spark, folder)
    return travel.find_impossible_hops(tables.venues, tables.checkins)


def inferred_home_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's most visited cell alongside their declared home cell."""
    tables = read_parquet_sources(spark, folder)
    return travel.infer_home_cells(tables.users, tables.venues, tables.checkins)
