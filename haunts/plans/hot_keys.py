"""Detection of hot (skewed) keys that are too large for a single task.

A key is hot if it is larger than the average shuffle partition, so there are always fewer hot keys than shuffle
partitions. Hot key detection only affects partitioning, never query results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    lit,
    try_element_at,
    when,
    xxhash64,
)

from haunts.session import get_shuffle_partitions

# Keys with fewer rows than this threshold are not worth splitting.
HOT_KEY_MIN_ROWS_SETTING = "spark.haunts.smallestHotKey"
HOT_KEY_MIN_ROWS = 100_000

_SHARDS_PER_AVG_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Maps the hash of each hot key to its shard count."""

    shards: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shards)

    def contains(self, *key_cols: Column | str) -> Column:
        return xxhash64(*key_cols).isin(list(self.shards))

    def shards_of(self, *key_cols: Column | str) -> Column:
        """Return the shard count for a row's key, or 1 if the key is not hot."""
        shards_by_hash = create_map(
            *(lit(n).cast("long") for entry in self.shards.items() for n in entry)
        )
        return coalesce(try_element_at(shards_by_hash, xxhash64(*key_cols)), lit(1))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Estimate the hot keys of ``df`` from one sampled scan of the key columns, with minimal shuffle."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / _get_hot_key_min_rows(df.sparkSession))
    return find_weighted_hot_keys(
        df.select(*key_cols).sample(fraction, seed=0), key_cols, lit(1 / fraction)
    )


def find_weighted_hot_keys(
    df: DataFrame, key_cols: Sequence[str], weight: Column
) -> HotKeys:
    """Find the keys that will be hot once each row of ``df`` fans out to ``weight`` rows."""
    return hot_keys_from_sizes(
        df.groupBy(*key_cols).agg(F.sum(weight.cast("double")).alias("size")), key_cols
    )


def hot_keys_from_sizes(sizes: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find the hot keys given one row per key with its ``size``. Small keys are aggregated into a single row."""
    min_rows = _get_hot_key_min_rows(sizes.sparkSession)
    num_partitions = get_shuffle_partitions(sizes.sparkSession)
    top_sizes = (
        sizes.groupBy(when(col("size") > min_rows, xxhash64(*key_cols)).alias("hash"))
        .agg(F.sum("size").alias("size"))
        .orderBy(col("hash").isNotNull(), desc("size"))
        .take(2 * num_partitions + 1)
    )
    avg_partition_size = sum(row.size for row in top_sizes) / num_partitions
    return HotKeys(
        {
            row.hash: min(
                math.ceil(_SHARDS_PER_AVG_PARTITION * row.size / avg_partition_size),
                num_partitions,
            )
            for row in top_sizes
            if row.hash is not None and row.size > avg_partition_size
        }
    )


def _get_hot_key_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_SETTING, str(HOT_KEY_MIN_ROWS)))
