"""Visits by friends to the same venue, either one after the other or at the same time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    greatest,
    lit,
    struct,
)

from haunts.functions.times import seconds_between, time_slot
from haunts.operators.checkins import filter_valid_checkins
from haunts.operators.interactions import PAIR_KEY
from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.joins import filter_known_ids, common_items, fan_out_join, lookup_join
from haunts.plans.scratch import materialize

LEAD_TIME = timedelta(days=30)
MAX_MEETING_GAP = timedelta(hours=1)


def friend_led_visits(
    users: DataFrame,
    checkins: DataFrame,
    socialgraph: DataFrame,
    within: timedelta = LEAD_TIME,
) -> DataFrame:
    """Count each user's first visits to a venue that came at most ``within`` after a friend's visit there.

    A friend's visits are reduced to the first and last in each time bucket of that length. Any window of that
    length that contains a visit contains one of these, so a frequent visitor's full history is never joined.
    """
    buckets = filter_valid_checkins(checkins, *PAIR_KEY).groupBy(
        *PAIR_KEY, time_slot(col("created_at"), within)
    )
    buckets = buckets.agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    pairs = buckets.groupBy(*PAIR_KEY).agg(
        F.min("first").alias("first_visit"),
        flatten(collect_list(array("first", "last"))).alias("times"),
    )
    pairs = materialize(filter_known_ids(pairs, users, "user_id"))

    shared_venues = common_items(
        get_friendships(socialgraph).select(*EDGE_KEY),
        EDGE_KEY,
        pairs,
        "user_id",
        ["venue_id"],
    )
    first_visit = col("own.first_visit")
    is_friend_led = exists(
        "other.times",
        lambda time: (time < first_visit) & (first_visit - time <= lit(within)),
    )
    led_counts = (
        shared_venues.filter(is_friend_led)
        .groupBy("user_id")
        .agg(count_distinct("venue_id").alias("led_visits"))
    )
    first_visit_counts = pairs.groupBy("user_id").agg(count("*").alias("first_visits"))
    counts = first_visit_counts.join(led_counts, "user_id", "left").fillna(
        {"led_visits": 0}
    )
    return counts.withColumn("led_share", col("led_visits") / col("first_visits"))


def friend_meetings(
    visits: DataFrame, edges: DataFrame, max_gap: timedelta = MAX_MEETING_GAP
) -> DataFrame:
    """Return ordered pairs of check-ins by a user and a friend they list, at one venue and at most ``max_gap`` apart.

    ``visits`` must have parsed timestamps and an ``is_new`` flag, and is read more than once. Pairs of two old
    check-ins are excluded. The join follows the distinct ``edges``, which avoids pairing all visitors of a busy venue.
    """
    # Assign each check-in to its own time slot and the next. A pair is emitted only in the first slot they share.
    slotted_visits = visits.withColumn("arrival", time_slot(col("created_at"), max_gap))
    slotted_visits = slotted_visits.withColumn(
        "slot", explode(array("arrival", col("arrival") + 1))
    )
    slot_key = ["venue_id", "slot"]
    is_candidate_slot = F.max("is_new") & (F.min("user_id") != F.max("user_id"))
    candidate_slots = (
        slotted_visits.groupBy(*slot_key)
        .agg(is_candidate_slot.alias("is_lively"))
        .filter("is_lively")
    )
    slotted_visits = materialize(
        lookup_join(slotted_visits, candidate_slots, slot_key, "semi")
    )
    user_slots = materialize(slotted_visits.select("user_id", *slot_key).distinct())
    shared_slots = common_items(edges, EDGE_KEY, user_slots, "user_id", slot_key)

    checkin = struct("id", "created_at", "arrival", "is_new")
    pairs = shared_slots.select(*EDGE_KEY, *slot_key)
    for id_col, struct_col in (("user_id", "own"), ("friend_id", "other")):
        checkins = slotted_visits.select(
            col("user_id").alias(id_col), *slot_key, checkin.alias(struct_col)
        )
        pairs = fan_out_join(materialize(pairs), checkins, [id_col, *slot_key])
    user_time = col("own.created_at")
    friend_time = col("other.created_at")
    meetings = pairs.filter(
        (col("slot") == greatest("own.arrival", "other.arrival"))
        & (F.abs(friend_time - user_time) <= lit(max_gap))
        & (col("own.is_new") | col("other.is_new"))
    )
    return meetings.select(
        col("own.id").alias("checkin_id"),
        col("other.id").alias("friend_checkin_id"),
        *EDGE_KEY,
        "venue_id",
        seconds_between(user_time, friend_time).alias("gap_seconds"),
    )
