"""Influence in the friend graph: PageRank, iterated until its error is provably small."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import LoopState, materialize

# Number of PageRank steps between checkpoints.
_STEPS_PER_ROUND = 8

# The error bound holds for graphs of up to this many users.
_MAX_USERS = 1e12


def friend_influence(
    users: DataFrame,
    socialgraph: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each user's ``followers`` and ``influence``: PageRank scaled to mean 1, within a relative ``tolerance``.

    Redistributing the rank of dangling nodes only scales the result, so it is left to the final normalization.
    After each round of power iteration, the iterates are combined to minimize the residual (reduced rank
    extrapolation), which more than halves the number of passes over the edges.
    """
    edges = get_friendships(socialgraph, users).select(*EDGE_KEY)
    transitions = lookup_join(
        edges,
        edges.groupBy("user_id").agg((damping / count("*")).alias("share")),
        "user_id",
    )
    transitions = materialize(transitions.union(users.select("id", "id", lit(0.0))))

    ranks = users.select(col("id").alias("user_id"), lit(1.0).alias("rank"))
    state = LoopState()
    residual_ratio, extrapolating = math.inf, True
    while residual_ratio > 1:
        iterates = state.advance(_run_pagerank_round(ranks, transitions, damping))
        weights = (
            _extrapolation_weights(iterates) if extrapolating else _last_step_weights()
        )
        rank = sum(weight * _rank_at_step(n + 1) for n, weight in enumerate(weights))
        residual = sum(weight * _rank_delta(n) for n, weight in enumerate(weights))
        ranks = iterates.select("user_id", rank.alias("rank"))
        previous_ratio = residual_ratio
        residual_ratio = (
            iterates.agg(
                F.max(
                    F.abs(residual) / _convergence_threshold(rank, damping, tolerance)
                )
            ).first()[0]
            or 0.0
        )
        extrapolating = extrapolating and residual_ratio < previous_ratio

    followers = transitions.groupBy(col("friend_id").alias("user_id")).agg(
        (count("*") - 1).alias("followers")
    )
    influence = col("rank") / (ranks.agg(avg("rank")).first()[0] or 1.0)
    return followers.join(ranks, "user_id").select(
        "user_id", "followers", influence.alias("influence")
    )


def _run_pagerank_round(
    ranks: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Return each user's rank after every step of a round. Zero-weight self-loops carry earlier ranks forward."""
    iterates = ranks.toDF("user_id", "step_0")
    is_self_loop = col("user_id") == col("friend_id")
    for n in range(_STEPS_PER_ROUND):
        previous_ranks = [
            F.max(when(is_self_loop, col(name))).alias(name)
            for name in iterates.columns[1:]
        ]
        next_rank = (1 - damping + F.sum(col("share") * _rank_at_step(n))).alias(
            f"step_{n + 1}"
        )
        iterates = (
            lookup_join(transitions, iterates, "user_id")
            .groupBy("friend_id")
            .agg(*previous_ranks, next_rank)
        )
        iterates = iterates.withColumnRenamed("friend_id", "user_id")
    return iterates


def _extrapolation_weights(iterates: DataFrame) -> list[float]:
    """Return the weights, summing to 1, that minimize the L2 norm of the combined rank deltas."""
    index_pairs = list(combinations_with_replacement(range(_STEPS_PER_ROUND), 2))
    dot_products = iterates.agg(
        *(F.sum(_rank_delta(i) * _rank_delta(j)) for i, j in index_pairs)
    ).first()
    gram_matrix = np.zeros((_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    for (i, j), value in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    if not gram_matrix.diagonal().all():
        return _last_step_weights()
    gram_matrix[np.diag_indices_from(gram_matrix)] *= 1 + 1e-12
    weights = np.linalg.solve(gram_matrix, np.ones(_STEPS_PER_ROUND))
    return (weights / weights.sum()).tolist()


def _last_step_weights() -> list[float]:
    return [0.0] * (_STEPS_PER_ROUND - 1) + [1.0]


def _convergence_threshold(rank: Column, damping: float, tolerance: float) -> Column:
    """Return the residual bound that, if met by all ranks, puts them within half the tolerance of the fixed point.

    A residual propagates like the teleport term. One that is a fraction of that term therefore gives a relative
    error of the same fraction, and one that is a fraction of the rank gives that fraction times the mean walk
    length. The other half of the tolerance covers the final normalization.
    """
    max_mean_walk_length = (math.log(_MAX_USERS) + 2) / (1 - damping)
    return tolerance / 4 * (1 - damping + F.abs(rank) / max_mean_walk_length)


def _rank_at_step(n: int) -> Column:
    return col(f"step_{n}")


def _rank_delta(n: int) -> Column:
    return _rank_at_step(n + 1) - _rank_at_step(n)
