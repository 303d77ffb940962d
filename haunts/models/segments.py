"""Behavioural user segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct

from haunts.models.splits import SEED
from haunts.operators.cohorts import with_friend_count
from haunts.operators.interactions import interactions
from haunts.operators.profiles import compute_activity_counts
from haunts.plans.joins import filter_known_ids
from haunts.plans.percentiles import weighted_percentiles
from haunts.plans.scratch import materialize

FEATURES = ("activity", "variety", "median_rating", "sociability")


def build_profile_features(
    users: DataFrame, checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame
) -> DataFrame:
    """Compute the four ``FEATURES`` for every profile that has a median rating, without building nested histories."""
    medians = weighted_percentiles(
        interactions(checkins, ratings),
        ["user_id"],
        "rating",
        "visits",
        median_rating=50,
    )
    user_stats = compute_activity_counts(checkins).join(medians, "user_id")
    return filter_known_ids(
        with_friend_count(user_stats, socialgraph), users, "user_id"
    ).select(
        "user_id",
        log("total_chk").alias("activity"),
        (col("distinct_chk") / col("total_chk")).alias("variety"),
        "median_rating",
        log(1 + col("friend_count")).alias("sociability"),
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 8, seed: int = SEED
) -> DataFrame:
    """Add ``segment`` to the output of ``build_profile_features`` by running k-means on the standardised features."""
    profiles = materialize(profiles)
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
