"""Connected components and shortest-path distances in the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.components import connected_components
from haunts.plans.joins import fan_out_join, lookup_join, union_by_name
from haunts.plans.scratch import LoopState, materialize

# Number of search steps before the visited users are materialized and their edges pruned.
_STEPS_PER_ROUND = 4

# Most searches finish within this many rounds. Later rounds use path doubling, subject to the two-hop path limit.
_ROUNDS_BEFORE_DOUBLING = 2
_MAX_TWO_HOP_PATHS = 10_000_000


def friend_components(users: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Return the id (smallest user id) and size of each user's connected component, treating edges as undirected."""
    components = connected_components(
        users.select("id"), get_friendships(socialgraph, users).select(*EDGE_KEY)
    )
    return components.toDF("user_id", "component_id", "component_size")


def friend_distance(
    users: DataFrame, socialgraph: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each user's distance in ``hops`` to the nearest ``user_id`` in ``sources``, and that source's id.

    Ties go to the smallest source id, and both columns are null if no source is reachable. A breadth-first search
    runs backwards from the sources. After each round it prunes the edges of visited users and, if the remaining
    graph is sparse, doubles its stride, so that long paths take only a few cheap passes.
    """
    frontier = materialize(
        sources.select(
            "user_id", lit(0).alias("hops"), col("user_id").alias("source_id")
        )
    )
    edges = get_friendships(socialgraph, users).select(*EDGE_KEY, lit(1).alias("cost"))
    edges = edges.union(users.select("id", "id", lit(0)))
    edge_state = LoopState()
    visited_by_round = [frontier]
    stride = 1
    depth = 0
    while not frontier.isEmpty():
        edges = edge_state.advance(
            lookup_join(
                edges, visited_by_round[-1].select("user_id"), "user_id", "anti"
            )
        )
        if (
            len(visited_by_round) > _ROUNDS_BEFORE_DOUBLING
            and _count_two_hop_paths(edges) <= _MAX_TWO_HOP_PATHS
        ):
            edges = edge_state.advance(_double_paths(edges))
            stride = 2 * stride
        visited_by_round.append(materialize(_expand_frontier(frontier, edges)))
        depth += stride * _STEPS_PER_ROUND
        frontier = visited_by_round[-1].filter(col("hops") == depth)
    return users.select(col("id").alias("user_id")).join(
        union_by_name(*visited_by_round), "user_id", "left"
    )


def _count_two_hop_paths(edges: DataFrame) -> float:
    in_degrees = edges.groupBy("friend_id").count().toDF("via", "ways_in")
    out_degrees = edges.groupBy("user_id").count().toDF("via", "ways_on")
    return (
        in_degrees.join(out_degrees, "via")
        .agg(F.sum(col("ways_in").cast("double") * col("ways_on")))
        .first()[0]
        or 0
    )


def _double_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum cost between each pair of users over paths of at most two edges."""
    paths = fan_out_join(
        edges.toDF("user_id", "via", "first"),
        edges.toDF("via", "friend_id", "second"),
        "via",
    )
    return paths.groupBy(*EDGE_KEY).agg(
        F.min(col("first") + col("second")).alias("cost")
    )


def _expand_frontier(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Return shortest paths for users within one round of ``reached``. ``edges`` must include zero-cost self-loops."""
    path = struct((col("hops") + col("cost")).alias("hops"), "source_id")
    for _ in range(_STEPS_PER_ROUND):
        paths = lookup_join(
            edges, reached.withColumnRenamed("user_id", "friend_id"), "friend_id"
        )
        reached = (
            paths.groupBy("user_id")
            .agg(F.min(path).alias("route"))
            .select("user_id", "route.*")
        )
    return reached
