"""Venue analytics: traffic, local popularity and venue-to-venue transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from haunts.operators.checkins import (
    find_heavy_users,
    home_cells,
    group_visits_by_user,
    filter_valid_checkins,
    venue_cells,
    venue_locations,
)
from haunts.operators.interactions import PAIR_KEY, interactions, select_rated_pairs
from haunts.plans.hot_keys import find_hot_keys
from haunts.plans.joins import lookup_join, repeat_rows
from haunts.plans.ordering import ordered_groups, rank_all, top_k
from haunts.plans.scratch import materialize


def build_venue_profiles(
    venues: DataFrame, checkins: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each venue's traffic, repeat visitors, mean visitor rating, and rank by visitors within its cell."""
    traffic = interactions(checkins, ratings).groupBy("venue_id")
    traffic = traffic.agg(
        F.sum("visits").alias("visits"),
        count("user_id").alias("visitors"),
        count_if(isnotnull("user_id") & (col("visits") > 1)).alias("repeat_visitors"),
        avg("rating").alias("mean_rating"),
        F.max("last_visit").alias("last_visit"),
    )
    cells = venue_locations(venues).select("venue_id", "v_gh4")
    profiles = cells.join(traffic, "venue_id", "left").fillna(
        0, ["visits", "visitors", "repeat_visitors"]
    )
    ranked = rank_all(
        profiles,
        ["v_gh4"],
        [desc("visitors"), "venue_id"],
        find_hot_keys(cells, ["v_gh4"]),
    )
    return ranked.select(
        *profiles.columns, when(isnotnull("v_gh4"), col("rank")).alias("cell_rank")
    )


def find_popular_unvisited_venues(
    homes: DataFrame, venues: DataFrame, visited: DataFrame, k: int
) -> DataFrame:
    """For each ``user_id, u_gh4`` in ``homes``, return that cell's top ``k`` unvisited venues by visitor count.

    ``visited`` holds the distinct non-null user-venue pairs, and is read more than once. Users are not joined to
    every venue in a cell: for a user who has visited ``n`` of them, only the cell's top ``n + k`` are needed.
    """
    cells = venue_cells(venues, "u_gh4")
    visitor_counts = cells.join(
        visited.groupBy("venue_id").agg(count("*").alias("visitors")), "venue_id"
    )
    cell_rankings = ordered_groups(
        visitor_counts,
        ["u_gh4"],
        [desc("visitors"), "venue_id"],
        find_hot_keys(cells, ["u_gh4"]),
    )
    visited_venue_counts = (
        lookup_join(visited, cells, "venue_id")
        .groupBy("user_id", "u_gh4")
        .agg(count("*").alias("tried"))
    )
    homes_with_counts = homes.join(
        visited_venue_counts, ["user_id", "u_gh4"], "left"
    ).fillna({"tried": 0})
    candidate_ranks = repeat_rows(homes_with_counts, col("tried") + k, "place")
    unvisited = lookup_join(
        candidate_ranks, cell_rankings.position("place").rows(), ["u_gh4", "place"]
    ).join(visited, PAIR_KEY, "anti")
    return top_k(unvisited, ["user_id"], ["place"], k).select(
        *PAIR_KEY, "u_gh4", "visitors", "rank"
    )


def recommend_for_cold_start(
    users: DataFrame,
    venues: DataFrame,
    checkins: DataFrame,
    ratings: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Recommend locally popular venues to users who have no rated visits for a rating model to learn from."""
    pairs = materialize(
        interactions(checkins.dropna(subset=PAIR_KEY), ratings).select(
            *PAIR_KEY, "rating"
        )
    )
    cold_start_users = home_cells(users).join(
        select_rated_pairs(pairs).select("user_id").distinct(), "user_id", "anti"
    )
    return find_popular_unvisited_venues(
        cold_start_users, venues, pairs.select(*PAIR_KEY), k
    )


def compute_venue_transitions(
    checkins: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute ranked venue-to-venue transition probabilities from consecutive check-ins."""
    visits = group_visits_by_user(
        filter_valid_checkins(checkins, *PAIR_KEY), find_heavy_users(checkins)
    )
    with_previous = visits.previous("previous", "venue_id", "created_at").rows()
    is_within_gap = col("created_at") - col("previous.created_at") <= lit(max_gap)
    transitions = (
        with_previous.filter(
            is_within_gap & (col("previous.venue_id") != col("venue_id"))
        )
        .groupBy(
            col("previous.venue_id").alias("from_venue_id"),
            col("venue_id").alias("to_venue_id"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("movers"))
    )
    by_origin = ordered_groups(
        materialize(transitions), ["from_venue_id"], [desc("moves"), "to_venue_id"]
    )
    ranked = by_origin.sum("all_moves", col("moves")).position("rank").rows()
    probability = col("moves") / col("all_moves")
    return ranked.select(
        *transitions.columns, probability.alias("probability"), col("rank").cast("int")
    )
