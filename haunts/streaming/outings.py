"""Sessionization of each user's check-ins into outings, separated by an inactivity gap.

Event time is bucketed into slots the length of the gap. A user's check-ins in one slot always belong to the same
outing, so they are pre-aggregated into one span before sorting. The rows a task receives per user are therefore
bounded by the number of slots, regardless of check-in volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from haunts.functions.times import time_slot
from haunts.operators.checkins import filter_valid_checkins
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize
from haunts.sources.folders import Folder
from haunts.streaming.runner import (
    StreamJob,
    build_foreach_batch_writer,
    explode_periods,
    period_of,
    period_partitioned_dataset,
    collect_periods,
)

SLOT_VENUES_SCHEMA = (
    "user_id bigint, slot bigint, venue_id bigint, created_at timestamp_ntz"
)
OUTINGS_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, checkins bigint, distinct_venues bigint"

INACTIVITY_GAP = timedelta(hours=3)

_OUTING_KEY = ["user_id", "started_at"]


def build_outings_job(
    checkins: DataFrame, folder: Folder, gap: timedelta = INACTIVITY_GAP
) -> StreamJob:
    """Build a job that upserts outings. If a late check-in merges two outings, the superseded one is deleted.

    An outing is stored in every period partition it overlaps, so a batch finds it in the periods near its check-ins.
    """
    venue_log = period_partitioned_dataset(folder / "slot_venues", SLOT_VENUES_SCHEMA)
    outings = period_partitioned_dataset(
        folder / "outings", OUTINGS_SCHEMA, _OUTING_KEY
    )
    event_time = col("created_at")
    start = col("started_at")
    end = col("ended_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_visits = batch_df.groupBy("user_id", "slot", "venue_id").agg(
            F.min(event_time).alias("created_at")
        )
        venue_log.upsert(
            first_visits.withColumn("period", period_of(event_time)), str(batch_id)
        )
        new_spans = (
            batch_df.groupBy("user_id", "slot")
            .agg(F.min(event_time), F.max(event_time), count("*"))
            .drop("slot")
        )
        stored_outings = outings.read(
            str(batch_id),
            collect_periods(batch_df, event_time - lit(gap), event_time + lit(gap)),
        )
        candidate_outings = lookup_join(
            stored_outings, batch_df.select("user_id").distinct(), "user_id", "semi"
        )
        spans = (
            candidate_outings.drop("distinct_venues", "period")
            .distinct()
            .withColumn("is_new", lit(False))
        )
        spans = materialize(
            _with_outing_start(
                spans.union(new_spans.withColumn("is_new", lit(True))), gap
            )
        )

        merged_outings = spans.groupBy(
            "user_id", col("outing_start").alias("started_at")
        ).agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("checkins").alias("checkins"),
            F.max("is_new").alias("is_new"),
        )
        changed_outings = materialize(merged_outings.filter("is_new").drop("is_new"))
        changed_outings = _with_distinct_venues(
            changed_outings,
            venue_log.read(partitions=collect_periods(changed_outings, start, end)),
            gap,
        )
        superseded_outings = explode_periods(
            spans.filter(~col("is_new") & (start != col("outing_start"))), start, end
        )
        outings.upsert(
            explode_periods(changed_outings, start, end),
            str(batch_id),
            deleted=superseded_outings.select(*outings.key),
        )

    def read_outings() -> DataFrame:
        return outings.read().filter(col("period") == period_of(start)).drop("period")

    visits = (
        filter_valid_checkins(checkins, "user_id")
        .drop("id")
        .withColumn("slot", time_slot(col("created_at"), gap))
    )
    return StreamJob(
        folder,
        {"outings": build_foreach_batch_writer(visits, process_batch)},
        read_outings,
    )


def _with_outing_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add an ``outing_start`` column with the start time of the outing each span belongs to."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    previous_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outing_start = coalesce(
        col("started_at") - previous_max_end > lit(gap), lit(True)
    )
    marked_spans = spans.withColumn(
        "outing_start", when(is_outing_start, col("started_at"))
    )
    return marked_spans.withColumn(
        "outing_start", F.max("outing_start").over(user_window)
    )


def _with_distinct_venues(
    outings: DataFrame, slot_venues: DataFrame, gap: timedelta
) -> DataFrame:
    start = col("started_at")
    end = col("ended_at")
    outing_slots = outings.withColumn(
        "slot", explode(sequence(time_slot(start, gap), time_slot(end, gap)))
    )
    outing_venues = lookup_join(slot_venues, outing_slots, ["user_id", "slot"])
    return outing_venues.groupBy(*outings.columns).agg(
        count_distinct("venue_id").alias("distinct_venues")
    )
