"""Scoring formulas shared by the rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, when

from haunts.functions.times import whole_days_since

# Floating-point sums depend on the order of addition, so values within this tolerance are treated as equal.
TOLERANCE = 1e-9

# A visit's weight decays by a factor of e over this many days.
DECAY_DAYS = 3000


def round_score(value: Column) -> Column:
    """Round to six decimals, adding an epsilon to avoid rounding ties so that partitioning cannot change a ranking."""
    return rint((value + TOLERANCE) * 1e6) / 1e6 + 0.0


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum one or more columns as a balanced expression tree. Spark cannot analyse a chain of a hundred additions."""
    mid = len(columns) // 2
    return (
        sum_columns(columns[:mid]) + sum_columns(columns[mid:]) if mid else columns[0]
    )


def blended_rating(user_rating: Column, friend_rating: Column) -> Column:
    """Sum the ratings if the user's is at least as high, otherwise average them. Default to ``friend_rating``."""
    return (
        when(user_rating.isNull(), friend_rating)
        .when(user_rating >= friend_rating - TOLERANCE, user_rating + friend_rating)
        .otherwise((user_rating + friend_rating) / 2)
    )


def log_recency_weight(
    timestamp: Column, as_of: Column, decay_days: float = DECAY_DAYS
) -> Column:
    """Return the log of a visit's recency weight: 0 at ``as_of``, lower before it and higher after it.

    Weights for distant dates overflow or underflow a double, so only exponentiate the difference of two log weights.
    """
    return whole_days_since(as_of, timestamp) / decay_days


def discrete_percentile(column: str, share: float) -> Column:
    """Aggregate to the smallest value with at least a fraction ``share`` of the non-null values at or below it.

    The aggregation buffer holds one counter per distinct value, which suits ratings and prefix distances.
    """
    return expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})")
