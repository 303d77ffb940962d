"""Queries on individual check-ins and user-venue pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haunts.functions.times import parse_time
from haunts.operators import checkins, interactions
from haunts.sources.tables import read_parquet_sources


def normalize_checkin_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse check-in timestamps and flag each as ok, missing or malformed."""
    return checkins.normalize_times(read_parquet_sources(spark, folder).checkins)


def user_geo_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's home coordinates and geohash cell."""
    return checkins.user_home_locations(read_parquet_sources(spark, folder).users)


def locate_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Add the venue's coordinates and geohash cell to each check-in."""
    tables = read_parquet_sources(spark, folder)
    return checkins.locate_checkins(tables.checkins, tables.venues)


def checkin_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between each check-in's reported location and its venue."""
    return checkins.checkin_displacement(locate_checkins(spark, folder))


def enrich_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Build the check-in fact table."""
    tables = read_parquet_sources(spark, folder)
    return checkins.enrich_checkins(tables.checkins, tables.venues)


def checkin_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's check-ins chronologically and add counts per user and per user-venue pair."""
    raw_checkins = read_parquet_sources(spark, folder).checkins
    visits = raw_checkins.select(
        "id", *interactions.PAIR_KEY, parse_time("created_at").alias("created_at")
    )
    return checkins.number_visits(visits)


def rate_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Add the user's mean rating of the venue to each row of the check-in fact table."""
    return interactions.add_checkin_ratings(
        enrich_checkins(spark, folder), read_parquet_sources(spark, folder).ratings
    )


def mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per user-venue pair, including pairs with no check-ins."""
    return interactions.mean_ratings(read_parquet_sources(spark, folder).ratings)


def last_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest check-in for each user-venue pair."""
    tables = read_parquet_sources(spark, folder)
    return interactions.get_last_visits(tables.checkins, tables.ratings)
