"""Alerts for friends who check in at the same venue at about the same time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haunts.operators.checkins import filter_valid_checkins
from haunts.operators.friend_visits import MAX_MEETING_GAP, friend_meetings
from haunts.operators.interactions import PAIR_KEY
from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder
from haunts.streaming.runner import (
    StreamJob,
    build_foreach_batch_writer,
    period_of,
    period_partitioned_dataset,
    collect_periods,
)

VISITS_SCHEMA = "id bigint, user_id bigint, venue_id bigint, created_at timestamp_ntz"
ALERTS_SCHEMA = """
    checkin_id bigint, friend_checkin_id bigint, user_id bigint, friend_id bigint, venue_id bigint,
    gap_seconds double"""


def build_meeting_alerts_job(
    checkins: DataFrame,
    socialgraph: DataFrame,
    folder: Folder,
    gap: timedelta = MAX_MEETING_GAP,
) -> StreamJob:
    """Build a job that appends each meeting once, in the micro-batch where its second check-in arrives.

    The friendships are read once, when the job is built.
    """
    visit_log = period_partitioned_dataset(folder / "visits", VISITS_SCHEMA)
    alerts = Dataset(folder / "alerts", ALERTS_SCHEMA)
    alerts.create_if_missing()
    edges = materialize(get_friendships(socialgraph).select(*EDGE_KEY))
    event_time = col("created_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_visits = visit_log.read(
            str(batch_id),
            collect_periods(batch_df, event_time - lit(gap), event_time + lit(gap)),
        ).drop("period")
        stored_visits = lookup_join(
            stored_visits, batch_df.select("venue_id").distinct(), "venue_id", "semi"
        )
        candidate_visits = batch_df.withColumn("is_new", lit(True)).unionByName(
            stored_visits.withColumn("is_new", lit(False))
        )
        alerts.upsert(
            friend_meetings(materialize(candidate_visits), edges, gap), str(batch_id)
        )
        visit_log.upsert(
            batch_df.withColumn("period", period_of(event_time)), str(batch_id)
        )

    return StreamJob(
        folder,
        {
            "alerts": build_foreach_batch_writer(
                filter_valid_checkins(checkins, *PAIR_KEY), process_batch
            )
        },
        alerts.read,
    )
