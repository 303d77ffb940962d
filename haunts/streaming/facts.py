"""Append-only fact tables built from the check-in stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, when

from haunts.functions.times import parse_time
from haunts.operators.checkins import locate_checkins, filter_valid_checkins
from haunts.operators.interactions import PAIR_KEY
from haunts.sources.folders import Folder
from haunts.streaming.repeats import deduplicate_stream
from haunts.streaming.runner import StreamJob, build_append_writer


def build_located_checkins_job(
    checkins: DataFrame, venues: DataFrame, folder: Folder
) -> StreamJob:
    """Build a job that appends each check-in, enriched with its venue's position, cell and displacement."""
    located_checkins = locate_checkins(checkins, venues)
    sink_folder = folder / "checkins"
    return StreamJob(
        folder,
        {"checkins": build_append_writer(located_checkins, sink_folder)},
        lambda: _read_sink_table(sink_folder, located_checkins),
    )


def build_checkin_dedup_job(checkins: DataFrame, folder: Folder) -> StreamJob:
    """Build a job that appends visits deduplicated by user, venue and parsed time, however late duplicates arrive.

    Rows missing any of these are written unchanged to ``<folder>/quarantine``, with an added ``reason`` column.
    """
    dedup_key = [*PAIR_KEY, "created_at"]
    sink_folder = folder / "visits"
    visits = deduplicate_stream(
        filter_valid_checkins(checkins, *PAIR_KEY), dedup_key
    ).select(*dedup_key, "id")
    reason = (
        when(isnull("user_id"), "null_user")
        .when(isnull("venue_id"), "null_venue")
        .when(parse_time("created_at").isNull(), "unreadable_time")
    )
    invalid_checkins = checkins.withColumn("reason", reason).filter(isnotnull("reason"))
    writers = {
        "visits": build_append_writer(visits, sink_folder),
        "quarantine": build_append_writer(invalid_checkins, folder / "quarantine"),
    }
    return StreamJob(folder, writers, lambda: _read_sink_table(sink_folder, visits))


def _read_sink_table(sink_folder: Folder, stream: DataFrame) -> DataFrame:
    return sink_folder.spark.read.schema(stream.schema).orc(sink_folder.path)
