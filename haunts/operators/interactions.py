"""User-venue interactions: visits and ratings aggregated to one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct

from haunts.functions.times import parse_time
from haunts.operators.checkins import venue_cells
from haunts.plans.joins import lookup_join

PAIR_KEY = ["user_id", "venue_id"]


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean and count of each pair's non-null ratings, whether or not the pair has a visit."""
    return ratings.groupBy(*PAIR_KEY).agg(
        avg("rating").alias("rating"), count("rating").alias("rating_count")
    )


def add_checkin_ratings(
    visits: DataFrame, ratings: DataFrame, preserve_partitioning: bool = False
) -> DataFrame:
    """Add the user's mean ``rating`` of the venue to each visit, or null if there is none.

    With ``preserve_partitioning``, Spark may reuse the visits' partitioning, so each user's rows must fit in one task.
    """
    if preserve_partitioning:
        means = _non_null_mean_ratings(ratings.repartition("user_id"))
        return visits.join(means, PAIR_KEY, "left").select(*visits.columns, "rating")
    return lookup_join(visits, _non_null_mean_ratings(ratings), PAIR_KEY, "left")


def add_pair_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Like ``add_checkin_ratings``, but for distinct ``pairs``. There are no hot keys, so a plain join is enough."""
    return pairs.join(_non_null_mean_ratings(ratings), PAIR_KEY, "left")


def visited_pairs(checkins: DataFrame) -> DataFrame:
    """Return the distinct user-venue pairs where both ids are non-null."""
    return checkins.select(*PAIR_KEY).dropna().distinct()


def visit_totals(checkins: DataFrame) -> DataFrame:
    """Return each pair's number of ``visits`` and its latest parseable timestamp, ``last_visit``."""
    return checkins.groupBy(*PAIR_KEY).agg(
        count("*").alias("visits"), F.max(parse_time("created_at")).alias("last_visit")
    )


def interactions(checkins: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``visit_totals`` with each pair's mean ``rating``. Ratings without a visit are dropped."""
    return add_pair_ratings(visit_totals(checkins), ratings)


def select_rated_pairs(pairs: DataFrame) -> DataFrame:
    """Select ``user_id, venue_id, rating`` from the rated interactions, as training data for a rating model."""
    return pairs.filter(isnotnull("rating")).select(*PAIR_KEY, "rating")


def to_interaction_matrix(pairs: DataFrame, venues: DataFrame) -> DataFrame:
    """Convert interactions to the output schema, adding each venue's geohash cell."""
    with_cells = lookup_join(pairs, venue_cells(venues), "venue_id", "left")
    return with_cells.select(
        *PAIR_KEY, "v_gh4", col("visits").alias("total_venue_chk"), "rating"
    )


def build_interaction_matrix(
    checkins: DataFrame, venues: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the sparse user-by-venue matrix of visit counts and mean ratings. Null ids form their own group."""
    return to_interaction_matrix(interactions(checkins, ratings), venues)


def get_last_visits(checkins: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each pair's latest check-in. Unparseable timestamps count as earliest, and ties go to the larger id."""
    visit = struct(
        parse_time("created_at").alias("created_at"), col("id").alias("checkin_id")
    )
    latest = checkins.select(*PAIR_KEY, visit.alias("visit")).groupBy(*PAIR_KEY)
    latest = latest.agg(
        F.max("visit").alias("visit"), count("*").alias("total_venue_chk")
    )
    rated = latest.join(_non_null_mean_ratings(ratings), PAIR_KEY, "left")
    return rated.select(
        *PAIR_KEY, "visit.checkin_id", "visit.created_at", "total_venue_chk", "rating"
    )


def _non_null_mean_ratings(ratings: DataFrame) -> DataFrame:
    is_complete = isnotnull("user_id") & isnotnull("venue_id") & isnotnull("rating")
    return mean_ratings(ratings.filter(is_complete)).drop("rating_count")
