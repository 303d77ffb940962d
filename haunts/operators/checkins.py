"""The check-in fact table: parsed timestamps, venue coordinates, geohash cells, displacement and visit order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, trim, when

from haunts.functions import geo
from haunts.functions.times import parse_time
from haunts.plans.hot_keys import HotKeys, find_hot_keys
from haunts.plans.joins import lookup_join
from haunts.plans.ordering import OrderedGroups, ordered_groups


def normalize_times(checkins: DataFrame) -> DataFrame:
    """Return each check-in's parsed timestamp, with a ``status`` of ok, missing or malformed."""
    raw_timestamp = trim(col("created_at").cast("string"))
    parsed = checkins.select(
        "id",
        parse_time("created_at").alias("created_at"),
        (raw_timestamp != "").alias("has_text"),
    )
    status = (
        when(isnotnull("created_at"), "ok")
        .when(col("has_text"), "malformed")
        .otherwise("missing")
    )
    return parsed.select("id", "created_at", status.alias("status"))


def filter_valid_checkins(checkins: DataFrame, *required_cols: str) -> DataFrame:
    """Parse ``created_at`` and keep the check-ins with a valid timestamp and no nulls in ``required_cols``."""
    # Exploding a single-element array blocks predicate pushdown, which would parse each timestamp twice.
    parsed_time = explode(array(parse_time("created_at")))
    parsed = checkins.dropna(subset=required_cols).select(
        "id", "user_id", "venue_id", parsed_time.alias("created_at")
    )
    return parsed.filter(isnotnull("created_at"))


def add_geo_cells(
    points: DataFrame, output_col: str = "gh4", precision: int = geo.CELL_GEOHASH_LENGTH
) -> DataFrame:
    """Add the geohash cell of each row's ``latitude`` and ``longitude``; null for an invalid point."""
    return points.withColumn(
        output_col, geo.geohash(geo.point_from_columns(), precision)
    )


def venue_locations(venues: DataFrame) -> DataFrame:
    """Return ``venue_id, latitude, longitude, v_gh4`` for every venue."""
    return add_geo_cells(
        venues.select(col("id").alias("venue_id"), "latitude", "longitude"), "v_gh4"
    )


def venue_cells(venues: DataFrame, output_col: str = "v_gh4") -> DataFrame:
    """Return the ``venue_id`` and geohash cell of each venue with valid coordinates."""
    return venue_locations(
        venues.filter(geo.is_valid_point(geo.point_from_columns()))
    ).select("venue_id", col("v_gh4").alias(output_col))


def user_home_locations(users: DataFrame) -> DataFrame:
    """Return ``user_id, u_latitude, u_longitude, u_gh4`` for every user."""
    homes = add_geo_cells(users.select("id", "latitude", "longitude"))
    return homes.toDF("user_id", "u_latitude", "u_longitude", "u_gh4")


def home_cells(users: DataFrame, output_col: str = "u_gh4") -> DataFrame:
    """Return the ``user_id`` and home geohash cell of each user with valid coordinates."""
    return user_home_locations(
        users.filter(geo.is_valid_point(geo.point_from_columns()))
    ).select("user_id", col("u_gh4").alias(output_col))


def locate_checkins(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Parse each check-in's timestamp and left join its venue's coordinates and cell. Supports streaming input.

    ``latitude`` and ``longitude`` hold the venue's coordinates; the reported ones are renamed to ``c_latitude`` and
    ``c_longitude``. ``dst`` is the geohash-prefix distance between the two points.
    """
    reported = checkins.withColumnsRenamed(
        {"latitude": "c_latitude", "longitude": "c_longitude"}
    )
    reported = reported.withColumn("created_at", parse_time("created_at"))
    return lookup_join(reported, venue_locations(venues), "venue_id", "left").select(
        "id",
        "user_id",
        "venue_id",
        "latitude",
        "longitude",
        "c_latitude",
        "c_longitude",
        geo.prefix_distance_km(
            geo.point_from_columns(), geo.point_from_columns("c_")
        ).alias("dst"),
        "v_gh4",
        "created_at",
    )


def checkin_displacement(located_checkins: DataFrame) -> DataFrame:
    """Return the geohash-prefix and great-circle distances between each check-in's reported location and its venue."""
    venue_point = geo.point_from_columns()
    reported_point = geo.point_from_columns("c_")
    return located_checkins.select(
        "id",
        geo.shared_prefix_length(venue_point, reported_point).alias("shared_chars"),
        "dst",
        geo.great_circle_km(venue_point, reported_point).alias("great_circle_km"),
    )


def find_heavy_users(checkins: DataFrame) -> HotKeys:
    """Find the ``user_id`` hot keys: users with too many check-ins for a single task."""
    return find_hot_keys(checkins, ["user_id"])


def group_visits_by_user(
    visits: DataFrame, hot_keys: HotKeys | None = None, users: DataFrame | None = None
) -> OrderedGroups:
    """Group visits by user, ordered by parsed timestamp (nulls first) and then by check-in id.

    If ``users`` is given, keep only the visits with a matching ``user_id`` and add its other columns to them.
    """
    return ordered_groups(visits, ["user_id"], ["created_at", "id"], hot_keys, users)


def number_visits(visits: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add the user's total visit count, the visit's sequence number, and the user's visit count at that venue."""
    history = group_visits_by_user(visits, hot_keys)
    return (
        history.size("total_chk")
        .position("checkin_seq")
        .size("total_venue_chk", "venue_id")
        .rows()
    )


def enrich_checkins(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Build the check-in fact table with locations and sequence numbers. Null ids are grouped as one user or venue."""
    return number_visits(locate_checkins(checkins, venues), find_heavy_users(checkins))
