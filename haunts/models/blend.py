"""Fit the weights that blend friends' mean rating with a user's own mean rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, least, sqrt, var_pop, when

from haunts.operators.interactions import PAIR_KEY
from haunts.operators.network import EDGE_KEY, FriendNetwork
from haunts.plans.joins import common_items, lookup_join

# The fit is treated as singular if a feature's variance is below this tolerance, or the features are collinear within it.
_SINGULARITY_TOLERANCE = 1e-12


def build_blend_examples(network: FriendNetwork) -> DataFrame:
    """Return each ``rating`` that has both a ``friend_mean`` for its venue and a leave-one-out ``own_mean`` for its user."""
    edges = network.edges.filter(col("user_id") != col("friend_id"))
    common_venues = common_items(
        edges, EDGE_KEY, network.opinions, "user_id", ["venue_id"]
    )
    examples = common_venues.groupBy(*PAIR_KEY).agg(
        F.max("own.rating").alias("rating"),
        (F.sum(col("votes") * col("other.rating")) / F.sum("votes")).alias(
            "friend_mean"
        ),
    )
    user_stats = network.opinions.groupBy("user_id").agg(
        F.sum("rating").alias("total"), count("*").alias("venues")
    )
    own_mean = (col("total") - col("rating")) / (col("venues") - 1)
    with_user_stats = lookup_join(
        examples, user_stats.filter(col("venues") > 1), "user_id"
    )
    return with_user_stats.select(*examples.columns, own_mean.alias("own_mean"))


def fit_blend(examples: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of ``rating`` on the two features; nulls if the fit is not unique.

    With two features there is a closed-form solution in the means and covariances, so a single pass is enough.
    """
    var_friend = var_pop("friend_mean")
    var_own = var_pop("own_mean")
    cov_features = covar_pop("friend_mean", "own_mean")
    cov_friend_rating = covar_pop("friend_mean", "rating")
    cov_own_rating = covar_pop("own_mean", "rating")
    determinant = var_friend * var_own - cov_features**2
    is_unique = (least(var_friend, var_own) > _SINGULARITY_TOLERANCE) & (
        determinant > _SINGULARITY_TOLERANCE * var_friend * var_own
    )
    friend_weight = when(
        is_unique,
        (var_own * cov_friend_rating - cov_features * cov_own_rating) / determinant,
    )
    own_weight = when(
        is_unique,
        (var_friend * cov_own_rating - cov_features * cov_friend_rating) / determinant,
    )
    residual_variance = (
        var_pop("rating")
        - friend_weight * cov_friend_rating
        - own_weight * cov_own_rating
    )
    return examples.agg(
        count("*").alias("examples"),
        (
            avg("rating")
            - friend_weight * avg("friend_mean")
            - own_weight * avg("own_mean")
        ).alias("intercept"),
        friend_weight.alias("friend_weight"),
        own_weight.alias("own_weight"),
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )
