"""Top venues by visit count in each geohash cell, over a sliding window of whole days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit

from haunts.functions.times import time_slot
from haunts.operators.checkins import filter_valid_checkins, venue_cells
from haunts.plans.joins import lookup_join, repartition_for_fan_out
from haunts.plans.ordering import top_k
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

DAILY_VISITS_SCHEMA = "v_gh4 string, venue_id bigint, day timestamp_ntz, visits bigint"
TOP_VENUES_SCHEMA = "v_gh4 string, window_start timestamp_ntz, rank int, venue_id bigint, visits bigint, cell_visits bigint"

_RANKING_KEY = ["v_gh4", "window_start"]


def build_trending_venues_job(
    checkins: DataFrame, venues: DataFrame, folder: Folder, days: int = 7, k: int = 3
) -> StreamJob:
    """Build a job that maintains the top ``k`` venues per cell, over windows of ``days`` days starting each midnight.

    Each batch is logged as daily counts per venue and only the affected rankings are recomputed, so a late check-in
    updates the windows it falls in. Counts only increase, so a ranking never shrinks and no rows need deleting.
    """
    visit_log = period_partitioned_dataset(folder / "daily_visits", DAILY_VISITS_SCHEMA)
    rankings = Dataset(folder / "leaders", TOP_VENUES_SCHEMA, _RANKING_KEY)
    rankings.create_if_missing()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("venue_id", "day").agg(count("*").alias("visits"))
        counts = materialize(lookup_join(counts, venue_cells(venues), "venue_id"))
        visit_log.upsert(
            counts.withColumn("period", period_of(col("day"))), str(batch_id)
        )
        affected_keys = materialize(
            _explode_windows(counts.select("v_gh4", "day").distinct(), days)
            .select(*_RANKING_KEY)
            .distinct()
        )

        daily_counts = _read_daily_counts(
            affected_keys, visit_log, timedelta(days=days)
        )
        top_venues = top_k(
            _sum_visits_by_window(daily_counts, days, "venue_id", "v_gh4"),
            _RANKING_KEY,
            [desc("visits"), "venue_id"],
            k,
        )
        cell_totals = _sum_visits_by_window(
            daily_counts, days, "v_gh4"
        ).withColumnRenamed("visits", "cell_visits")
        rankings.upsert(
            top_venues.join(
                cell_totals.join(affected_keys, _RANKING_KEY), _RANKING_KEY
            ),
            str(batch_id),
        )

    day = col("created_at").cast("date").cast("timestamp_ntz")
    visits = filter_valid_checkins(checkins, "venue_id").select(
        "venue_id", day.alias("day")
    )
    return StreamJob(
        folder,
        {"leaders": build_foreach_batch_writer(visits, upsert_batch)},
        rankings.read,
    )


def _explode_windows(daily_df: DataFrame, days: int) -> DataFrame:
    window_starts = array(
        *(col("day") - lit(timedelta(days=offset)) for offset in range(days))
    )
    return daily_df.withColumn("window_start", explode(window_starts))


def _read_daily_counts(
    ranking_keys: DataFrame, visit_log: Dataset, duration: timedelta
) -> DataFrame:
    """Read the daily counts needed for the given rankings. A window spans at most two time slots of the same duration."""
    start = col("window_start")
    start_slots = ranking_keys.select(
        "v_gh4", time_slot(start, duration).alias("slot")
    ).distinct()
    required_slots = start_slots.withColumn(
        "slot", explode(array("slot", col("slot") + 1))
    )
    daily_counts = visit_log.read(
        partitions=collect_periods(ranking_keys, start, start + lit(duration))
    )
    return lookup_join(
        daily_counts.withColumn("slot", time_slot(col("day"), duration)),
        required_slots,
        ["v_gh4", "slot"],
        "semi",
    )


def _sum_visits_by_window(
    daily_counts: DataFrame, days: int, *group_cols: str
) -> DataFrame:
    """Sum visits per group and window. Each group is pre-aggregated to one row per day so it fits in one task."""
    daily_totals = repartition_for_fan_out(
        daily_counts.groupBy(*group_cols, "day").agg(F.sum("visits").alias("visits")),
        *group_cols,
    )
    return (
        _explode_windows(daily_totals, days)
        .groupBy(*group_cols, "window_start")
        .agg(F.sum("visits").alias("visits"))
    )
