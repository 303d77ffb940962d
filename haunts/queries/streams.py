"""Queries that run a streaming job over all available files and return its output table.

Rerunning with the same ``root`` resumes from the checkpoint and reads only new files. Without ``root``, the job
starts from scratch in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haunts.sources.folders import Folder
from haunts.sources.tables import read_parquet_sources, read_parquet_stream
from haunts.sources.warehouse import Warehouse
from haunts.streaming import facts, meetings, outings, totals, trending


def stream_located_checkins(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append incoming check-ins enriched with venue coordinates, geohash cell and displacement."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    venues = read_parquet_sources(spark, folder).venues
    return facts.build_located_checkins_job(
        checkins, venues, _get_job_folder(spark, root, "located_checkins")
    ).catch_up()


def stream_distinct_checkins(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the check-in stream and quarantine invalid rows."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    return facts.build_checkin_dedup_job(
        checkins, _get_job_folder(spark, root, "distinct_checkins")
    ).catch_up()


def stream_interaction_matrix(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the interaction matrix from the check-in and rating streams."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    ratings = read_parquet_stream(spark, folder, "ratings")
    venues = read_parquet_sources(spark, folder).venues
    return totals.build_interaction_matrix_job(
        checkins, ratings, venues, _get_job_folder(spark, root, "interaction_matrix")
    ).catch_up()


def stream_user_state(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain each user's running totals and last known venue."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    venues = read_parquet_sources(spark, folder).venues
    return totals.build_user_states_job(
        checkins, venues, _get_job_folder(spark, root, "user_state")
    ).catch_up()


def stream_trending_venues(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the three most visited venues per geohash cell over a seven-day sliding window."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    venues = read_parquet_sources(spark, folder).venues
    return trending.build_trending_venues_job(
        checkins, venues, _get_job_folder(spark, root, "trending_venues")
    ).catch_up()


def stream_outings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Sessionize each user's check-ins into outings, split on inactivity gaps longer than three hours."""
    return outings.build_outings_job(
        read_parquet_stream(spark, folder, "checkins"),
        _get_job_folder(spark, root, "outings"),
    ).catch_up()


def stream_friend_meetings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Emit an alert whenever a user and a friend check in at the same venue within an hour of each other."""
    checkins = read_parquet_stream(spark, folder, "checkins")
    socialgraph = read_parquet_sources(spark, folder).socialgraph
    return meetings.build_meeting_alerts_job(
        checkins, socialgraph, _get_job_folder(spark, root, "friend_meetings")
    ).catch_up()


def _get_job_folder(spark: SparkSession, root: str | None, job: str) -> Folder:
    return Warehouse(spark, root).root / "streams" / job
