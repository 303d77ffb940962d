"""User mobility analysis: trajectories, hops, trips and flows.

A stop is a check-in with a user and a valid timestamp at a venue with valid coordinates, which give its location.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from haunts.functions import geo
from haunts.functions.arrays import collect_in_order
from haunts.functions.scores import discrete_percentile
from haunts.functions.times import timestamp_literal, seconds_between
from haunts.operators.checkins import (
    find_heavy_users,
    group_visits_by_user,
    locate_checkins,
    filter_valid_checkins,
    user_home_locations,
    venue_cells,
    venue_locations,
)
from haunts.operators.interactions import PAIR_KEY, visit_totals
from haunts.plans.joins import lookup_join
from haunts.plans.ordering import ordered_groups
from haunts.plans.scratch import materialize

SECONDS_PER_HOUR = 3600


def get_stops(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Return every stop with its venue's coordinates and geohash cell."""
    valid_venues = venue_locations(venues).filter(
        geo.is_valid_point(geo.point_from_columns())
    )
    return lookup_join(
        filter_valid_checkins(checkins, *PAIR_KEY), valid_venues, "venue_id"
    )


def build_user_trajectories(
    users: DataFrame,
    venues: DataFrame,
    checkins: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each known user's venue coordinates in visit order, with their home location, for travel maps.

    ``start`` and ``end`` filter visits to ``[start, end)``. Sequence numbers still refer to the full history.
    """
    visits = group_visits_by_user(
        locate_checkins(checkins, venues),
        find_heavy_users(checkins),
        user_home_locations(users),
    )
    return (
        visits.position("checkin_seq")
        .rows()
        .filter(_in_period(start, end))
        .select(
            "user_id",
            "checkin_seq",
            col("id").alias("checkin_id"),
            "venue_id",
            "created_at",
            "latitude",
            "longitude",
            "u_latitude",
            "u_longitude",
        )
    )


def build_travel_maps(
    cohort: DataFrame,
    users: DataFrame,
    venues: DataFrame,
    checkins: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return one row per ``user_id`` in ``cohort``: the home location and ``path`` of stops in ``[start, end)``.

    A path is a single array, so it must fit in one row. Use ``build_user_trajectories`` for histories of any length.
    """
    homes = materialize(
        lookup_join(
            user_home_locations(users), cohort.select("user_id"), "user_id", "semi"
        ).drop("u_gh4")
    )
    cohort_stops = get_stops(
        lookup_join(checkins, homes, "user_id", "semi"), venues
    ).filter(_in_period(start, end))
    stop = struct("created_at", "venue_id", "latitude", "longitude")
    paths = cohort_stops.groupBy("user_id").agg(
        collect_in_order(stop, "created_at", "id").alias("path")
    )
    return homes.join(paths, "user_id", "left").withColumn(
        "path", coalesce("path", array())
    )


def compute_median_hop_distance(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute each user's number of hops between consecutive check-ins and their median geohash-prefix distance.

    Hops to or from a venue without valid coordinates are excluded.
    """
    visits = lookup_join(
        filter_valid_checkins(checkins, "user_id"),
        venue_locations(venues).drop("v_gh4"),
        "venue_id",
        "left",
    )
    hops = _with_previous_visit(visits, checkins, "latitude", "longitude")
    distances = hops.select(
        "user_id",
        geo.prefix_distance_km(
            geo.point_from_columns("previous."), geo.point_from_columns()
        ).alias("km"),
    )
    medians = distances.groupBy("user_id").agg(
        count("km").alias("hops"), discrete_percentile("km", 0.5).alias("median_hop_km")
    )
    return medians.filter(col("hops") > 0)


def summarize_travel(
    users: DataFrame, venues: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Summarize each known user's stops, distinct cells, total distance, farthest stop and share away from home."""
    legs = _with_previous_visit(
        get_stops(checkins, venues), checkins, "latitude", "longitude"
    )
    by_venue = legs.groupBy("user_id", "latitude", "longitude", "v_gh4").agg(
        count("*").alias("stops"), F.sum(_leg_km()).alias("km")
    )
    away_stops = (col("v_gh4") != col("u_gh4")).cast("int") * col("stops")
    return (
        lookup_join(by_venue, user_home_locations(users), "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("stops").alias("stops"),
            count_distinct("v_gh4").alias("cells"),
            coalesce(F.sum("km"), lit(0.0)).alias("total_km"),
            F.max(_home_distance_km()).alias("farthest_km"),
            (F.sum(away_stops) / F.sum("stops")).alias("away_share"),
        )
    )


def find_away_trips(
    users: DataFrame, venues: DataFrame, checkins: DataFrame, away_km: float = 100.0
) -> DataFrame:
    """Find each user's trips: maximal runs of consecutive stops more than ``away_km`` from home."""
    homes = user_home_locations(users).filter(
        geo.is_valid_point(geo.point_from_columns("u_"))
    )
    heavy_users = find_heavy_users(checkins)
    is_away = _home_distance_km() > away_km
    visits = group_visits_by_user(get_stops(checkins, venues), heavy_users, homes)
    # Gaps and islands: the running count of stops near home is constant within a trip.
    runs = visits.running_sum("run", (~is_away).cast("int")).rows().filter(is_away)
    trips = runs.groupBy("user_id", "run").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("stops"),
        F.max(_home_distance_km()).alias("farthest_km"),
    )
    numbered_trips = (
        ordered_groups(trips, ["user_id"], ["run"], heavy_users)
        .position("trip_seq")
        .rows()
    )
    return numbered_trips.select(
        "user_id",
        col("trip_seq").cast("int"),
        "started_at",
        "ended_at",
        "stops",
        "farthest_km",
    )


def find_impossible_hops(
    venues: DataFrame,
    checkins: DataFrame,
    min_km: float = 100.0,
    max_km_per_hour: float = 1000.0,
) -> DataFrame:
    """Find stops more than ``min_km`` from the user's previous stop that imply a speed above ``max_km_per_hour``."""
    hops = _with_previous_visit(
        get_stops(checkins, venues),
        checkins,
        "id",
        "created_at",
        "latitude",
        "longitude",
    ).select(
        col("id").alias("checkin_id"),
        "user_id",
        col("previous.id").alias("previous_id"),
        _leg_km().alias("distance_km"),
        _leg_seconds().alias("elapsed_seconds"),
    )
    reachable_km = col("elapsed_seconds") * max_km_per_hour / SECONDS_PER_HOUR
    return hops.filter(
        (col("distance_km") > min_km) & (col("distance_km") > reachable_km)
    )


def compute_cell_flows(venues: DataFrame, checkins: DataFrame) -> DataFrame:
    """Compute origin-destination flows between cells: move count, distinct users and median duration."""
    flow_key = ["from_gh4", "to_gh4"]
    legs = _with_previous_visit(
        get_stops(checkins, venues), checkins, "v_gh4", "created_at"
    )
    moves = legs.filter(col("previous.v_gh4") != col("v_gh4")).select(
        col("previous.v_gh4").alias("from_gh4"),
        col("v_gh4").alias("to_gh4"),
        "user_id",
        "id",
        (_leg_seconds() / SECONDS_PER_HOUR).alias("hours"),
    )
    by_duration = (
        ordered_groups(materialize(moves), flow_key, ["hours", "id"])
        .position("place")
        .size("moves")
        .rows()
    )
    return by_duration.groupBy(*flow_key).agg(
        count("*").alias("moves"),
        count_distinct("user_id").alias("movers"),
        F.min(when(2 * col("place") >= col("moves"), col("hours"))).alias(
            "median_hours"
        ),
    )


def infer_home_cells(
    users: DataFrame, venues: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Infer each user's home as their most visited cell, with a ``status`` comparing it to the recorded home."""
    located = lookup_join(visit_totals(checkins), venue_cells(venues), "venue_id")
    by_cell = located.groupBy("user_id", "v_gh4").agg(F.sum("visits").alias("visits"))
    inferred = by_cell.groupBy("user_id").agg(
        min_by("v_gh4", struct(-col("visits"), "v_gh4")).alias("inferred_gh4"),
        (F.max("visits") / F.sum("visits")).alias("share"),
    )
    status = (
        when(isnull("inferred_gh4"), "no_evidence")
        .when(isnull("u_gh4"), "filled")
        .when(col("u_gh4") == col("inferred_gh4"), "confirmed")
        .otherwise("differs")
    )
    homes = user_home_locations(users).join(inferred, "user_id", "left")
    return homes.select(
        "user_id", "u_gh4", "inferred_gh4", "share", status.alias("status")
    )


def _with_previous_visit(
    visits: DataFrame, checkins: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` of the user's previous visit as the struct ``previous``."""
    return (
        group_visits_by_user(visits, find_heavy_users(checkins))
        .previous("previous", *columns)
        .rows()
    )


def _leg_km() -> Column:
    return geo.great_circle_km(
        geo.point_from_columns("previous."), geo.point_from_columns()
    )


def _leg_seconds() -> Column:
    return seconds_between(col("previous.created_at"), col("created_at"))


def _home_distance_km() -> Column:
    return geo.great_circle_km(geo.point_from_columns("u_"), geo.point_from_columns())


def _in_period(start: datetime | None, end: datetime | None) -> Column:
    start_condition = (
        lit(True) if start is None else col("created_at") >= timestamp_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (col("created_at") < timestamp_literal(end))
    )
