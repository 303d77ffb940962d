"""Array aggregation with deterministic ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, sort_array, struct, when


def collect_in_order(value: Column, *order_by: str) -> Column:
    """Aggregate a group's non-null values into an array sorted by the ``order_by`` columns."""
    entry = when(value.isNotNull(), struct(*order_by, value.alias("value")))
    return sort_array(collect_list(entry))["value"]
