"""Exact weighted percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when


def weighted_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str, **percents: int
) -> DataFrame:
    """Return each group's total weight and, for each percent, the smallest value whose cumulative weight reaches it.

    Rows are first aggregated to one per distinct value, so this suits low-cardinality columns such as ratings.
    """
    window = Window.partitionBy(*by)
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    histogram = histogram.withColumns(
        {
            "so_far": F.sum(weight_col).over(window.orderBy(value_col)),
            "total": F.sum(weight_col).over(window),
        }
    )
    percentiles = (
        F.min(
            when(100 * col("so_far") >= percent * col("total"), col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return histogram.groupBy(*by).agg(F.sum(weight_col).alias(weight_col), *percentiles)
