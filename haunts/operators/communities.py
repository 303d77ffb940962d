"""Community detection on the friend graph by modularity maximization."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.components import symmetrize_edges, labels_to_components
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import LoopState, materialize
from haunts.session import overridden

# Stop at the first iteration that improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.01

# Each iteration skips about one in this many users, so that neighbours do not keep swapping labels.
_MOVE_SKIP_MODULUS = 7

# Each iteration joins several new tables with one row per user. Broadcasting would send them all through the driver.
_DISABLE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def friend_communities(users: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Return each user's community id (its smallest user id), community size, and total and internal degree.

    Each user starts in a singleton community. Every iteration merges each community into the neighbour with the
    highest modularity gain, then moves each user to their best community, until the gain is negligible. Labels
    only propagate along edges, so communities never span connected components. The result is deterministic.
    """
    edges = materialize(
        symmetrize_edges(
            get_friendships(socialgraph, users).select(*EDGE_KEY)
        ).distinct()
    )
    with overridden(users.sparkSession, _DISABLE_BROADCAST_CONF):
        members = _detect_communities(edges)
    is_internal = col("label") == col("target")
    degrees = _label_edges(edges, members).groupBy("user_id")
    degrees = degrees.agg(
        F.count("*").alias("links"), count_if(is_internal).alias("inside_links")
    )
    communities = labels_to_components(
        members.select("user_id", "label")
    ).withColumnRenamed("node", "user_id")
    all_users = users.select(col("id").alias("user_id")).join(
        communities.join(degrees, "user_id"), "user_id", "left"
    )
    return all_users.fillna({"size": 1, "links": 0, "inside_links": 0}).select(
        "user_id",
        coalesce("component", "user_id").alias("community_id"),
        col("size").alias("community_size"),
        "links",
        "inside_links",
    )


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Return the highest-modularity assignment found, as ``user_id, links, label`` for every user with an edge."""
    members = (
        edges.groupBy("user_id")
        .agg(F.count("*").alias("links"))
        .withColumn("label", col("user_id"))
    )
    total_degree = float(edges.count())
    if not total_degree:
        return members
    community_edges = edges.toDF("label", "target").withColumn("ties", lit(1))
    edge_state = LoopState()
    best_modularity = -1.0
    # The previous assignment may turn out to be the best, so alternate between two states to keep it available.
    merge_state = LoopState()
    assignment_states = (LoopState(), LoopState())
    for iteration in count():
        merged = merge_state.advance(
            _merge_communities(members, community_edges, total_degree)
        )
        reassigned = assignment_states[iteration % 2].advance(
            _reassign_users(merged, edges, total_degree, iteration)
        )
        community_edges = edge_state.advance(
            _label_edges(edges, reassigned)
            .groupBy("label", "target")
            .agg(F.count("*").alias("ties"))
        )
        gain = _modularity(community_edges, total_degree) - best_modularity
        if gain < MIN_MODULARITY_GAIN:
            return reassigned if gain > 0 else members
        members = reassigned
        best_modularity = best_modularity + gain


def _label_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add the user's community as ``label`` and the friend's community as ``target`` to each edge."""
    labels = members.select("user_id", "label")
    return lookup_join(
        lookup_join(edges, labels, "user_id"),
        labels.toDF("friend_id", "target"),
        "friend_id",
    )


def _community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy(col("label").alias("target")).agg(
        F.sum("links").alias("volume")
    )


def _best_target(gain: Column) -> Column:
    return min_by("target", struct(-gain, "target")).alias("target")


def _merge_communities(
    members: DataFrame, community_edges: DataFrame, total_degree: float
) -> DataFrame:
    """Relabel each community with its best merge target. Two that choose each other take the smaller label."""
    volumes = _community_volumes(members)
    candidates = lookup_join(
        lookup_join(community_edges, volumes, "target"),
        volumes.toDF("label", "own_volume"),
        "label",
    )
    gain = col("ties") - col("own_volume") / total_degree * col("volume")
    best_targets = (
        candidates.filter((col("label") != col("target")) & (gain > 0))
        .groupBy("label")
        .agg(_best_target(gain))
    )
    by_pair = best_targets.groupBy(
        least("label", "target"), greatest("label", "target")
    )
    best_targets = by_pair.agg(
        F.max("label").alias("label"), F.min("target").alias("target")
    ).select("label", "target")
    relabelled = lookup_join(members, best_targets, "label", "left")
    return relabelled.select(
        "user_id", "links", coalesce("target", "label").alias("label")
    )


def _reassign_users(
    members: DataFrame, edges: DataFrame, total_degree: float, iteration: int
) -> DataFrame:
    """Assign each user to the community with the highest modularity gain, which may be their current one."""
    friend_labels = lookup_join(
        edges,
        members.select("user_id", "label").toDF("friend_id", "target"),
        "friend_id",
    )
    current_labels = members.select("user_id", "label", lit(0))
    edge_counts = friend_labels.select("user_id", "target", lit(1).alias("ties")).union(
        current_labels
    )
    edge_counts = edge_counts.groupBy("user_id", "target").agg(
        F.sum("ties").alias("ties")
    )
    candidates = lookup_join(
        lookup_join(edge_counts, members, "user_id"),
        _community_volumes(members),
        "target",
    )
    volume_without_user = col("volume") - when(
        col("target") == col("label"), col("links")
    ).otherwise(0)
    best_targets = candidates.groupBy("user_id", "links", "label")
    best_targets = best_targets.agg(
        _best_target(col("ties") - col("links") / total_degree * volume_without_user)
    )
    is_skipped = pmod(xxhash64("user_id", lit(iteration)), lit(_MOVE_SKIP_MODULUS)) == 0
    return best_targets.select(
        "user_id",
        "links",
        when(is_skipped, col("label")).otherwise(col("target")).alias("label"),
    )


def _modularity(community_edges: DataFrame, total_degree: float) -> float:
    internal_degree = F.sum(
        when(col("label") == col("target"), col("ties")).otherwise(0)
    )
    terms = community_edges.groupBy("label").agg(
        (internal_degree / total_degree - (F.sum("ties") / total_degree) ** 2).alias(
            "term"
        )
    )
    # Decimal sums are exact, so summation order cannot affect the convergence check.
    return float(terms.agg(F.sum(col("term").cast("decimal(20,18)"))).first()[0])
