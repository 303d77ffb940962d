"""Skew-resistant joins that split each hot key across multiple tasks."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haunts.plans.hot_keys import HotKeys, hot_keys_from_sizes
from haunts.plans.scratch import materialize
from haunts.session import overridden, get_shuffle_partitions

# Maximum number of items per holder that may be shuffled as a single array.
LONGEST_PACKED_LIST = 2_000

_TASK_COLUMN = "_task"
_REPEAT_CHUNK_SIZE = 100_000

# Batched joins stage one copy of a wide row for about this many requests, in row groups small enough to read.
_REQUESTS_PER_CHUNK = 1_000
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` (many rows per key) to a lookup ``table`` (few rows per key) using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. The join keys must therefore differ from those of adjacent
    operators: null-safe equality distinguishes them from grouping keys, and a marker from those of other lookups.
    Spark still decides whether to broadcast ``table`` based on its size.
    """
    key_aliases = {
        name: f"_table_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    marker = zlib.crc32(f"{how} {df.columns}".encode())
    left_marker, right_marker = (
        isnull(name).cast("long") * marker for name in min(key_aliases.items())
    )
    conditions = [
        *(col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()),
        left_marker == right_marker,
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_known_ids(df: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where each of ``columns`` matches an ``id`` in ``table``."""
    for column in columns:
        df = lookup_join(df, table.select(col("id").alias(column)), column, "semi")
    return df


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    right_size: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, balancing both input and output size across tasks.

    The output can be skewed even when neither input is, which AQE cannot detect. For each hot key,
    the larger side is salted across shards and the smaller side is replicated to all of them. Both sides are
    read twice, so they should be cheap to compute or materialised. ``right_size`` is the number of flat rows
    that a nested row of ``right`` represents.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_size = lit(1) if right_size is None else right_size
    combined = left.select(*keys, lit(None).alias("size")).union(
        right.select(*keys, right_size)
    )
    left_count = count_if(isnull("size"))
    right_count = F.count("size")
    join_cost = (left_count + 1.0) * (coalesce(F.sum("size"), lit(0)) + 1)
    key_costs = combined.groupBy(*keys).agg(
        (left_count >= right_count).alias("left_is_longer"), join_cost.alias("size")
    )
    hot_keys = hot_keys_from_sizes(key_costs, [*keys, "left_is_longer"])
    if not hot_keys:
        return repartition_for_fan_out(left, *keys).join(
            repartition_for_fan_out(right, *keys), keys
        )
    left = _salt_join_side(left, keys, hot_keys, is_left=True)
    right = _salt_join_side(right, keys, hot_keys, is_left=False)
    return left.join(right, [*keys, _TASK_COLUMN]).drop(_TASK_COLUMN)


def join_wide_rows(
    requests: DataFrame, table: DataFrame, on: Sequence[str], parts: int, size: Column
) -> DataFrame:
    """Join narrow ``requests`` to a wide ``table``, shuffling each wide row once to every ``part`` that requests it.

    ``requests`` is split into ``parts`` partitions of bounded size. Wide rows are replicated within each partition's
    task, so a grouping that includes ``part`` never shuffles the copies. ``size`` is ``right_size`` in ``fan_out_join``.
    """
    (joined,) = join_wide_rows_in_batches(requests, table, on, parts, size, waves=1)
    return joined


def join_wide_rows_in_batches(
    requests: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    parts: int,
    size: Column,
    waves: int,
) -> list[DataFrame]:
    """Return the result of ``join_wide_rows`` in ``waves`` batches of whole partitions, renumbered in each batch.

    Computing the batches sequentially shuffles only a fraction of the wide rows at a time.
    """
    request_list = collect_list(struct(*requests.drop("part", *on).columns)).alias(
        "_recipients"
    )
    grouped_requests = materialize(requests.groupBy("part", *on).agg(request_list))
    batches = (
        _stage_wide_rows_by_batch(grouped_requests, table, on, size, waves)
        if waves > 1
        else [fan_out_join(grouped_requests, table, on, size)]
    )
    repartitioned = (
        batch.repartitionById(math.ceil(parts / waves), "part") for batch in batches
    )
    return [
        batch.select("part", *table.columns, inline("_recipients"))
        for batch in repartitioned
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def repartition_for_fan_out(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out, regardless of the input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (at least once), indexed from 1. Large repeat counts are split across tasks."""
    start = col("_start")
    chunks = df.withColumn(
        "_start", explode(sequence(lit(1).cast("long"), times, lit(_REPEAT_CHUNK_SIZE)))
    )
    indices = sequence(start, least(start + _REPEAT_CHUNK_SIZE - 1, times))
    return (
        repartition_for_fan_out(chunks, *chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_start")
    )


def common_items(
    pairs: DataFrame,
    ends: tuple[str, str],
    holdings: DataFrame,
    holder: str,
    item: Sequence[str],
) -> DataFrame:
    """Return one row for each pair and each item shared by the two holders in its ``ends`` columns.

    ``holdings`` has one row per holder and item, and should be materialised. Its other columns are returned in
    the structs ``own`` and ``other``, for the first and second holder. Each pair scans its shorter item list
    and looks the items up in the longer one, so a very large list is not rescanned for every pair.
    """
    first, second = ends
    details = struct(
        *(name for name in holdings.columns if name not in (holder, *item))
    )
    item_counts = holdings.groupBy(holder).count()
    sized_pairs = lookup_join(
        lookup_join(pairs, item_counts.toDF(first, "_first"), first),
        item_counts.toDF(second, "_second"),
        second,
    )
    is_flipped = col("_flipped")
    oriented_pairs = materialize(
        sized_pairs.select(
            *pairs.columns, (col("_first") > col("_second")).alias("_flipped")
        )
    )
    oriented_pairs = oriented_pairs.withColumns(
        {
            "_short": when(is_flipped, col(second)).otherwise(col(first)),
            "_long": when(is_flipped, col(first)).otherwise(col(second)),
        }
    )

    def select_items(side: str) -> DataFrame:
        return holdings.select(
            col(holder).alias(side), *item, details.alias(f"{side}_details")
        )

    shared_items = lookup_join(
        fan_out_join(oriented_pairs, select_items("_short"), "_short"),
        select_items("_long"),
        ["_long", *item],
    )
    short_details = col("_short_details")
    long_details = col("_long_details")
    return shared_items.select(
        *pairs.columns,
        *item,
        when(is_flipped, long_details).otherwise(short_details).alias("own"),
        when(is_flipped, short_details).otherwise(long_details).alias("other"),
    )


def count_common_items(pairs: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add the ``count`` of shared items to distinct ``pairs`` of holders, dropping pairs that share none.

    ``holdings`` has distinct holder and item rows, and should be materialised. Each pair's shorter item list is
    shuffled to the longer one as an array. Only pairs with a list too long for an array fall back to ``common_items``.
    """
    (first, second), (holder, item) = pairs.columns, holdings.columns
    item_counts = materialize(holdings.groupBy(holder).count())
    oversized_holders = materialize(
        item_counts.filter(col("count") > LONGEST_PACKED_LIST).select(holder)
    )
    item_lists = materialize(
        lookup_join(holdings, oversized_holders, holder, "anti")
        .groupBy(holder)
        .agg(collect_list(item).alias("items"))
    )
    sized_pairs = lookup_join(
        lookup_join(pairs, item_counts.toDF(first, "_first"), first),
        item_counts.toDF(second, "_second"),
        second,
    )
    is_packed = greatest("_first", "_second") <= LONGEST_PACKED_LIST
    is_flipped = col("_first") > col("_second")
    sized_pairs = materialize(
        sized_pairs.select(
            first, second, is_packed.alias("_packed"), is_flipped.alias("_flipped")
        )
    )

    def swap_if_flipped(a: str, b: str) -> list[Column]:
        return [
            when(col("_flipped"), col(y)).otherwise(col(x)) for x, y in ((a, b), (b, a))
        ]

    packed_pairs = (
        sized_pairs.filter("_packed")
        .select(*swap_if_flipped(first, second), "_flipped")
        .toDF("_short", "_long", "_flipped")
    )
    for side in ("_short", "_long"):
        packed_pairs = lookup_join(
            packed_pairs, item_lists.toDF(side, f"{side}_items"), side
        )
    # Exploding a single-element array blocks predicate pushdown, which would compute the intersection twice.
    count = explode(
        array(F.size(array_intersect("_long_items", "_short_items")).cast("long"))
    )
    counts = (
        packed_pairs.select(*swap_if_flipped("_short", "_long"), count)
        .toDF(first, second, "count")
        .filter(col("count") > 0)
    )
    if oversized_holders.isEmpty():
        return counts
    fallback_items = common_items(
        sized_pairs.filter(~col("_packed")).select(first, second),
        (first, second),
        holdings,
        holder,
        [item],
    )
    return counts.union(fallback_items.groupBy(first, second).count())


def _stage_wide_rows_by_batch(
    grouped_requests: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    size: Column,
    waves: int,
) -> list[DataFrame]:
    """Join ``grouped_requests`` to ``table`` and split into batches. The join is materialised so it runs only once."""
    chunk_counts = grouped_requests.groupBy(*on).agg(
        ceil(F.sum(F.size("_recipients")) / _REQUESTS_PER_CHUNK).alias("_lots")
    )
    chunks = lookup_join(grouped_requests, chunk_counts, on).groupBy(
        *on, pmod(xxhash64("part"), "_lots").alias("_lot")
    )
    chunks = materialize(
        chunks.agg(collect_list(struct("part", "_recipients")).alias("_orders"))
    )
    with overridden(table.sparkSession, _WIDE_ROW_PARQUET_OPTIONS):
        staged = materialize(fan_out_join(chunks, table, on, size))

    def select_batch(batch_id: int) -> DataFrame:
        batch_requests = F.filter(
            "_orders", lambda request: request["part"] % waves == batch_id
        )
        return staged.select(*table.columns, inline(batch_requests)).withColumn(
            "part", (col("part") / waves).cast("int")
        )

    return [select_batch(batch_id) for batch_id in range(waves)]


def _salt_join_side(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, is_left: bool
) -> DataFrame:
    """Salt and repartition one join side. A hot key's shards go to consecutive partitions, so they never collide."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salt = pmod(xxhash64(*df.columns), hot_keys.shards_of(*keys, lit(is_left)))
    num_replicas = hot_keys.shards_of(*keys, lit(not is_left))
    salted = df.withColumn(
        _TASK_COLUMN, explode(sequence(salt, salt + num_replicas - 1))
    )
    partition_id = pmod(F.hash(*keys) + col(_TASK_COLUMN), lit(num_partitions)).cast(
        "int"
    )
    return salted.withColumn(_TASK_COLUMN, partition_id).repartitionById(
        num_partitions, _TASK_COLUMN
    )
