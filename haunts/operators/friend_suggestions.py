"""Friend suggestions based on friends of friends."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit

from haunts.operators.interactions import visited_pairs
from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.joins import (
    count_common_items,
    fan_out_join,
    lookup_join,
    repeat_rows,
)
from haunts.plans.ordering import ordered_groups, top_k
from haunts.plans.scratch import materialize, materialize_all
from haunts.plans.twins import get_class_features, find_equivalence_classes

# A hub is a user with more than this many two-hop paths through it per edge, in or out. Likewise, a busy venue yields
# more than this many pairs per visitor. Both are handled separately, so the rows enumerated stay linear in the input.
MAX_FAN_OUT = 100

_SUGGESTION_KEY = ["user_id", "candidate_id"]


def friend_suggestions(
    users: DataFrame,
    checkins: DataFrame,
    socialgraph: DataFrame,
    k: int = 10,
    crowd: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return each user's top ``k`` friends of friends, ranked by mutual friends, then shared venues, then id.

    The result is exact, although paths through a hub are never enumerated. Shared venues only break ties,
    so they are counted only for candidates with enough mutual friends to reach the top ``k``.
    """
    edges, visited = materialize_all(
        get_friendships(socialgraph, users).select(*EDGE_KEY), visited_pairs(checkins)
    )
    in_edges, out_edges = edges.toDF("user_id", "via"), edges.toDF(
        "via", "candidate_id"
    )
    hubs = materialize(_find_high_fan_out_keys(in_edges, out_edges, "via", crowd))
    if hubs.isEmpty():
        mutual_counts = _count_paths(in_edges, out_edges)
    else:
        mutual_counts = _count_paths(
            lookup_join(in_edges, hubs, "via", "anti"), out_edges
        )
        in_edges, out_edges = materialize_all(
            *(
                lookup_join(side_edges, hubs, "via", "semi")
                for side_edges in (in_edges, out_edges)
            )
        )
        visits = materialize_all(
            _filter_linked_visits(in_edges, "user_id", visited),
            _filter_linked_visits(out_edges, "candidate_id", visited),
        )
        busy_venues = materialize(_find_high_fan_out_keys(*visits, "venue_id", crowd))
        followers = _build_hub_side(in_edges, visits[0], "user_kind", busy_venues)
        mutual_counts = _add_hub_candidates(
            mutual_counts,
            followers,
            _build_hub_side(out_edges, visits[1], "kind", busy_venues),
            edges,
            k,
        )

    candidates = mutual_counts.filter(col("user_id") != col("candidate_id"))
    candidates = materialize(
        candidates.join(edges.toDF(*_SUGGESTION_KEY), _SUGGESTION_KEY, "anti")
    )
    thresholds = top_k(candidates, ["user_id"], [desc("mutual_friends")], k)
    thresholds = thresholds.groupBy("user_id").agg(F.min("mutual_friends").alias("bar"))
    top_candidates = (
        lookup_join(candidates, thresholds, "user_id")
        .filter(col("mutual_friends") >= col("bar"))
        .drop("bar")
    )
    top_candidates = materialize(top_candidates)

    shared_venue_counts = count_common_items(
        top_candidates.select(*_SUGGESTION_KEY), visited
    ).withColumnRenamed("count", "shared_venues")
    scored = top_candidates.join(shared_venue_counts, _SUGGESTION_KEY, "left").fillna(
        {"shared_venues": 0}
    )
    return top_k(
        scored,
        ["user_id"],
        [desc("mutual_friends"), desc("shared_venues"), "candidate_id"],
        k,
    )


class _HubSide(NamedTuple):
    """Users on the incoming or outgoing side of the hubs, grouped into equivalence classes by hubs and busy venues."""

    classes: DataFrame
    traits: DataFrame
    quiet_visits: DataFrame


def _find_high_fan_out_keys(
    left: DataFrame, right: DataFrame, key: str, crowd: int
) -> DataFrame:
    """Return the join keys that would produce more than ``crowd`` output rows per input row."""
    key_counts = (
        left.groupBy(key)
        .count()
        .toDF(key, "left")
        .join(right.groupBy(key).count().toDF(key, "right"), key)
    )
    output_rows = col("left").cast("double") * col("right")
    return key_counts.filter(output_rows > crowd * (col("left") + col("right"))).select(
        key
    )


def _filter_linked_visits(
    edges: DataFrame, user_col: str, visited: DataFrame
) -> DataFrame:
    return lookup_join(
        visited.toDF(user_col, "venue_id"),
        edges.select(user_col).distinct(),
        user_col,
        "semi",
    )


def _count_paths(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    return (
        fan_out_join(in_edges, out_edges, "via")
        .groupBy(*_SUGGESTION_KEY)
        .agg(count("*").alias("mutual_friends"))
    )


def _build_hub_side(
    hub_edges: DataFrame, visits: DataFrame, class_col: str, busy_venues: DataFrame
) -> _HubSide:
    user_col = visits.columns[0]
    features = hub_edges.select(
        user_col, lit(True).alias("is_hub"), col("via").alias("trait")
    )
    features = features.union(
        lookup_join(visits, busy_venues, "venue_id", "semi").select(
            user_col, lit(False), "venue_id"
        )
    )
    classes = find_equivalence_classes(features, user_col, class_col)
    quiet_visits = lookup_join(visits, busy_venues, "venue_id", "anti")
    return _HubSide(
        classes,
        materialize(get_class_features(features, classes)),
        materialize(quiet_visits),
    )


def _add_hub_candidates(
    mutual_counts: DataFrame,
    followers: _HubSide,
    followees: _HubSide,
    edges: DataFrame,
    k: int,
) -> DataFrame:
    """Add shared hubs to ``mutual_counts``, along with candidates who could reach the top ``k`` through hubs alone.

    Such a candidate either shares a low-fan-out venue with the user, or is ranked by equivalence class and id
    only. Classes are paired only if they share a hub.
    """
    class_key = ["user_kind", "kind"]
    hub_features = (
        side.traits.filter("is_hub").drop("is_hub") for side in (followers, followees)
    )
    class_pairs = materialize(
        fan_out_join(*hub_features, "trait")
        .groupBy(*class_key)
        .agg(count("*").alias("hubs"))
    )
    user_venues, candidate_venues = (
        side.traits.filter(~col("is_hub")).drop("is_hub")
        for side in (followers, followees)
    )
    shared_venues = lookup_join(
        fan_out_join(class_pairs, user_venues, "user_kind"),
        candidate_venues,
        ["kind", "trait"],
        "semi",
    ).groupBy(*class_key)
    overlap = class_pairs.join(
        shared_venues.agg(count("*").alias("busy_venues")), class_key, "left"
    )
    overlap = materialize(overlap.fillna({"busy_venues": 0}))

    co_visitors = fan_out_join(
        followers.quiet_visits, followees.quiet_visits, "venue_id"
    ).select(*_SUGGESTION_KEY)
    extra_candidates = co_visitors.union(
        _top_candidates_by_class(
            overlap, followers.classes, followees.classes, edges, k
        )
    )
    pairs = mutual_counts.unionByName(
        extra_candidates.withColumn("mutual_friends", lit(0))
    )
    pairs = pairs.groupBy(*_SUGGESTION_KEY).agg(F.sum("mutual_friends").alias("others"))
    pairs = lookup_join(
        lookup_join(pairs, followers.classes, "user_id", "left"),
        followees.classes,
        "candidate_id",
        "left",
    )
    total = col("others") + coalesce("hubs", lit(0))
    return (
        lookup_join(pairs, overlap, class_key, "left")
        .filter(total > 0)
        .select(*_SUGGESTION_KEY, total.alias("mutual_friends"))
    )


def _top_candidates_by_class(
    overlap: DataFrame,
    followers: DataFrame,
    followees: DataFrame,
    edges: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top candidates of each follower's class, with enough extra to exclude the user and their friends."""
    user_limits = followers.join(
        edges.groupBy("user_id").agg((count("*") + 1 + k).alias("need")), "user_id"
    )
    class_limits = user_limits.groupBy("user_kind").agg(F.max("need").alias("need"))
    class_pairs = lookup_join(
        lookup_join(overlap, class_limits, "user_kind"),
        followees.groupBy("kind").count(),
        "kind",
    )
    members = (
        ordered_groups(followees, ["kind"], ["candidate_id"]).position("member").rows()
    )
    candidates = lookup_join(
        repeat_rows(class_pairs, least("need", "count"), "member"),
        members,
        ["kind", "member"],
    )
    order = [desc("hubs"), desc("busy_venues"), "candidate_id"]
    rankings = (
        ordered_groups(materialize(candidates.drop("need")), ["user_kind"], order)
        .position("place")
        .rows()
    )
    return lookup_join(
        repeat_rows(user_limits, col("need"), "place"), rankings, ["user_kind", "place"]
    ).select(*_SUGGESTION_KEY)
