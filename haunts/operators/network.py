"""Base views of the friend graph shared by the social analyses."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from haunts.operators.interactions import PAIR_KEY, interactions
from haunts.plans.joins import filter_known_ids, lookup_join
from haunts.plans.scratch import materialize_all

EDGE_KEY = ["user_id", "friend_id"]


def count_edges(socialgraph: DataFrame) -> DataFrame:
    """Return each distinct edge from ``user_id`` to ``friend_id``, with its row count as ``votes``."""
    edges = socialgraph.select("first_user_id", "second_user_id").toDF(*EDGE_KEY)
    return edges.groupBy(*EDGE_KEY).agg(count("*").alias("votes"))


def get_friendships(
    socialgraph: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return ``count_edges`` without self-loops or null ids, restricted to edges between ``users`` if given."""
    edges = socialgraph.filter(col("first_user_id") != col("second_user_id"))
    return count_edges(
        edges
        if users is None
        else filter_known_ids(edges, users, "first_user_id", "second_user_id")
    )


def get_active_users(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return the users with at least one check-in. Only these users get a profile."""
    return users.join(
        checkins.select(col("user_id").alias("id")).distinct(), "id", "semi"
    )


@dataclass(frozen=True)
class FriendNetwork:
    """The directed friend graph together with user-venue visit counts and ratings.

    ``edges`` holds ``user_id, friend_id, votes`` between active users, self-loops included.
    ``interactions`` holds ``user_id, venue_id, visits, rating``. Both are read several times.
    """

    edges: DataFrame
    interactions: DataFrame

    @property
    def opinions(self) -> DataFrame:
        """The interactions that have a rating."""
        return self.interactions.filter(isnotnull("rating")).select(
            *PAIR_KEY, "visits", "rating"
        )

    def for_cohort(self, cohort: DataFrame) -> FriendNetwork:
        """Restrict scoring to the ``user_id`` values in ``cohort``. Friends outside the cohort still count in full."""
        return replace(
            self,
            edges=lookup_join(self.edges, cohort.select("user_id"), "user_id", "semi"),
        )


def build_friend_network(
    users: DataFrame, checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame
) -> FriendNetwork:
    """Aggregate the source tables to one row per edge and one per visited pair, ahead of any fan-out joins."""
    edges = filter_known_ids(
        count_edges(socialgraph), get_active_users(users, checkins), *EDGE_KEY
    )
    pairs = interactions(checkins.dropna(subset=PAIR_KEY), ratings).drop("last_visit")
    return FriendNetwork(*materialize_all(edges, pairs))
