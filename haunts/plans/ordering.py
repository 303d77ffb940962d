"""Skew-resistant window functions for groups of any size.

Ordinary groups use a standard window. Hot groups are range-partitioned into slices that are windowed separately,
and a one-row summary per slice carries counts, totals and last values across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from haunts.plans.hot_keys import HotKeys, find_hot_keys
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize
from haunts.session import get_shuffle_partitions

Order = Sequence[Column | str]

_SLICE = "_slice"
_PLACE = "_place"
_CARRY = "_carry"
_RANGE_BITS = 12


def ordered_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    hot_keys: HotKeys | None = None,
    group_lookup: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` for window functions. ``order`` must leave no ties within a group.

    Pass ``hot_keys`` if they can be computed from a cheaper table than ``df``. If given, ``group_lookup`` (one row per
    group) is inner-joined to filter the groups and add its columns; that join shares its shuffle with the windows.
    """
    hot_keys = find_hot_keys(df, by) if hot_keys is None else hot_keys
    ordinary_df = df.filter(~hot_keys.contains(*by)) if hot_keys else df
    ordinary_df = (
        ordinary_df
        if group_lookup is None
        else ordinary_df.join(group_lookup, list(by))
    )
    if not hot_keys:
        return OrderedGroups(by, order, ordinary_df)
    hot_df = df.filter(hot_keys.contains(*by))
    slices = materialize(
        (hot_df if group_lookup is None else lookup_join(hot_df, group_lookup, by))
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
    return OrderedGroups(by, order, ordinary_df, slices, slices)


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over ordered groups. Each method adds one column, and ``rows`` returns the result."""

    by: Sequence[str]
    order: Order
    ordinary: DataFrame
    slices: DataFrame | None = None
    sliced: DataFrame | None = None

    def position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group, as a ``bigint``."""
        return self._running(
            name, lambda window: row_number().over(window).cast("long"), F.count("*")
        )

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        return self._running(name, F.sum(value).over, F.sum(value))

    def size(self, name: str, *within: str) -> OrderedGroups:
        """Add the row count of the group, or of the subgroup defined by the ``within`` columns."""
        return self._total(name, F.count("*"), F.sum, within)

    def sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's sum of ``value`` as a column."""
        return self._total(name, F.sum(value), F.sum, ())

    def maximum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's maximum ``value`` as a column."""
        return self._total(name, F.max(value), F.max, ())

    def previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add the previous row's ``columns`` as a struct, which is null for a group's first row."""
        value = struct(*columns)
        return self._extend(
            name,
            whole=lag(value).over(self._whole_group()),
            summary=max_by(value, _PLACE),
            carry=lag(_CARRY).over(Window.partitionBy(*self.by).orderBy(_SLICE)),
            stitched=coalesce(lag(value).over(self._one_slice()), _CARRY),
        )

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE, _PLACE))

    def _running(
        self, name: str, window_fn: Callable[[WindowSpec], Column], summary: Column
    ) -> OrderedGroups:
        preceding_slices = (
            Window.partitionBy(*self.by)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
        return self._extend(
            name,
            whole=window_fn(self._whole_group().rowsBetween(*cumulative_frame)),
            summary=summary,
            carry=coalesce(F.sum(_CARRY).over(preceding_slices), lit(0)),
            stitched=window_fn(self._one_slice().rowsBetween(*cumulative_frame))
            + col(_CARRY),
        )

    def _total(
        self,
        name: str,
        aggregate: Column,
        merge_fn: Callable[[str], Column],
        within: Sequence[str],
    ) -> OrderedGroups:
        window = Window.partitionBy(*self.by, *within)
        return self._extend(
            name,
            whole=aggregate.over(window),
            summary=aggregate,
            carry=merge_fn(_CARRY).over(window),
            stitched=col(_CARRY),
            within=within,
        )

    def _extend(
        self,
        name: str,
        whole: Column,
        summary: Column,
        carry: Column,
        stitched: Column,
        within: Sequence[str] = (),
    ) -> OrderedGroups:
        """Add a column computed as ``whole`` for ordinary groups and as ``stitched`` for hot groups.

        ``summary`` aggregates a slice to one value, and ``carry`` combines a group's summaries into the value
        that each slice needs from the other slices.
        """
        extended = replace(self, ordinary=self.ordinary.withColumn(name, whole))
        if self.sliced is None:
            return extended
        key_cols = [*self.by, *within, _SLICE]
        carry_df = (
            self.slices.groupBy(*key_cols)
            .agg(summary.alias(_CARRY))
            .withColumn(_CARRY, carry)
        )
        return replace(
            extended,
            sliced=lookup_join(self.sliced, carry_df, key_cols)
            .withColumn(name, stitched)
            .drop(_CARRY),
        )

    def _whole_group(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)

    def _one_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.by, _SLICE).orderBy(_PLACE)


def rank_all(
    df: DataFrame, by: Sequence[str], order: Order, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    ranked = ordered_groups(df, by, order, hot_keys).position("rank").rows()
    return ranked.withColumn("rank", col("rank").cast("int"))


def top_k(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark limits every group
    to ``k`` rows per task before the shuffle, so hot groups need no slicing.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k)


def parts_needed(df: DataFrame, weight_col: str, max_weight: int) -> int:
    """Return a partition count that keeps all tasks busy, with at most about ``max_weight`` per partition."""
    return max(
        math.ceil((df.agg(F.sum(weight_col)).first()[0] or 0) / max_weight),
        get_shuffle_partitions(df.sparkSession),
    )


def assign_balanced_partitions(
    df: DataFrame, order: Order, weight_col: str, num_partitions: int
) -> DataFrame:
    """Add a 0-based ``part`` column that splits the ordered rows into contiguous ranges of roughly equal weight.

    ``df`` is read more than once, so it should be materialised.
    """
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 1
    cumulative_df = (
        ordered_groups(df.withColumn("part", lit(0)), ["part"], order)
        .running_sum("_end", col(weight_col))
        .rows()
    )
    partition_id = least(
        floor((col("_end") - col(weight_col)) / total_weight * num_partitions),
        lit(num_partitions - 1),
    )
    return cumulative_df.withColumn("part", partition_id.cast("int")).drop("_end")


def get_result_page(
    df: DataFrame, order: Order, page_size: int, offset: int = 0
) -> DataFrame:
    """Return ``page_size`` rows after skipping ``offset``, with their 1-based ``position`` in ``order``.

    Each task keeps only its top ``offset + page_size`` rows, and only the page itself is numbered in one partition.
    """
    page = df.orderBy(*order).offset(offset).limit(page_size)
    position = row_number().over(Window.orderBy(*order)).cast("long") + offset
    return page.select(position.alias("position"), "*")


def nth_largest(df: DataFrame, column: str, n: int) -> int | None:
    """Return the ``n``-th largest value of an integer column without sorting it, or None if it has fewer values.

    Each pass builds a histogram with a few thousand buckets, and the next reads only the bucket containing the result.
    """
    value = col(column)
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    if not 0 < n <= count:
        return None
    while low < high:
        bucket = shiftright(value, max((high - low).bit_length() - _RANGE_BITS, 0))
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(bucket)
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(histogram.collect(), reverse=True):
            if n <= count:
                break
            n -= count
    return low
