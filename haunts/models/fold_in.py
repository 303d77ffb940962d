"""ALS fold-in: fit factors for new users while holding the venue factors fixed."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    sort_array,
    struct,
)

from haunts.functions.times import timestamp_literal, parse_time
from haunts.models.factors import FactorModel
from haunts.models.kernels.least_squares import solve_normal_equations
from haunts.models.kernels.vectors import to_lists, to_matrix
from haunts.plans.joins import lookup_join


def find_new_users(checkins: DataFrame, since: datetime) -> DataFrame:
    """Return the ``user_id`` values whose earliest valid check-in timestamp is at or after ``since``."""
    first_checkins = checkins.groupBy("user_id").agg(
        F.min(parse_time("created_at")).alias("first_seen")
    )
    return first_checkins.filter(col("first_seen") >= timestamp_literal(since)).select(
        "user_id"
    )


def fit_user_factors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return ``user_id, features``: the non-negative factors that best fit each user's ratings of known venues.

    Spark aggregates the normal equations, so a task gets one small system per user regardless of their rating count.
    """
    if model.settings.implicit:
        raise ValueError("Only a rating model can take in new users")
    rank = model.settings.rank
    reg_param = model.settings.reg_param
    # The normal equations are far larger than a rating row, so repartition by user before partial aggregation.
    samples = lookup_join(pairs, model.venues, "venue_id").hint("rebalance", "user_id")
    terms = samples.select(
        "user_id", "features", "rating", posexplode("features").alias("row", "part")
    )
    gram_row = [
        F.sum(col("part").cast("double") * col("features")[i]) for i in range(rank)
    ]
    equation = array(*gram_row, F.sum(col("part") * col("rating")))
    equations = terms.groupBy("user_id", "row").agg(
        equation.alias("sums"), count("*").alias("ratings")
    )
    systems = equations.groupBy("user_id").agg(
        flatten(sort_array(collect_list(struct("row", "sums")))["sums"]).alias(
            "system"
        ),
        (F.max("ratings") * reg_param).alias("ridge"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            system = to_matrix(batch["system"]).reshape(-1, rank, rank + 1)
            factors = solve_normal_equations(
                system[:, :, :-1], system[:, :, -1], batch["ridge"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "features": to_lists(factors.astype(np.float32)),
                }
            )

    return systems.mapInArrow(solve_batches, "user_id bigint, features array<float>")
