"""Predict the probability that a user revisits a venue from historical check-ins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log1p, when

from haunts.functions.times import timestamp_literal, whole_days_since
from haunts.operators.checkins import filter_valid_checkins
from haunts.operators.interactions import PAIR_KEY
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize

HORIZON = timedelta(days=90)


def predict_revisits(
    checkins: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the ``probability`` of a revisit within ``horizon``, and the outcome, for each pair seen before ``cutoff``.

    A logistic regression is trained on examples from one horizon earlier, whose labels are all known by the cutoff.
    This prevents leakage: check-ins at or after the cutoff never affect a probability.
    """
    visits = materialize(filter_valid_checkins(checkins, *PAIR_KEY).drop("id"))
    train_df = materialize(
        _build_examples(visits, cutoff - horizon, horizon).select(
            "features", "returned"
        )
    )
    probability = _fit_revisit_model(
        train_df.withColumn("label", col("returned").cast("double"))
    )
    return (
        _build_examples(visits, cutoff, horizon)
        .withColumn("probability", probability)
        .drop("features")
    )


def _fit_revisit_model(train_df: DataFrame) -> Column:
    """Return the fitted probability as an expression over ``features``, or a smoothed base rate if a class is missing."""
    num_examples, num_positives = train_df.agg(count("*"), count_if("returned")).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    model = regression.fit(train_df.withColumn("features", array_to_vector("features")))
    terms = (
        weight * col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-(model.intercept + sum(terms))))


def _build_examples(
    visits: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each pair's frequency, recency and user activity features as of ``cutoff``, with the ``returned`` label."""
    visit_time = col("created_at")
    prior_visit_time = when(visit_time < timestamp_literal(cutoff), visit_time)
    pair_stats = visits.groupBy(*PAIR_KEY).agg(
        count(prior_visit_time).alias("visits"),
        F.max(prior_visit_time).alias("last_visit"),
        F.min(prior_visit_time).alias("first_visit"),
        count_if(prior_visit_time >= timestamp_literal(cutoff - horizon)).alias(
            "recent"
        ),
        F.max(
            (visit_time >= timestamp_literal(cutoff))
            & (visit_time < timestamp_literal(cutoff + horizon))
        ).alias("returned"),
    )
    user_stats = (
        visits.filter(visit_time < timestamp_literal(cutoff))
        .groupBy("user_id")
        .agg(
            count("*").alias("user_visits"),
            count_if(visit_time >= timestamp_literal(cutoff - horizon)).alias(
                "user_recent"
            ),
            F.max(visit_time).alias("user_last_visit"),
        )
    )
    counts = [col(name) for name in ("visits", "recent", "user_visits", "user_recent")]
    ages = [
        whole_days_since(col(name), timestamp_literal(cutoff))
        for name in ("last_visit", "first_visit", "user_last_visit")
    ]
    visit_span_days = whole_days_since(col("first_visit"), col("last_visit"))
    features = array(*(log1p(value) for value in (*counts, *ages, visit_span_days)))
    examples = lookup_join(pair_stats.filter(col("visits") > 0), user_stats, "user_id")
    return examples.select(
        *PAIR_KEY, "visits", "last_visit", "returned", features.alias("features")
    )
