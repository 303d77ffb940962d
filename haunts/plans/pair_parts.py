"""Co-partitioned joins of pairs to lookup tables on either key, with a single shuffle of the pairs.

Pairs are partitioned by one of their two keys. Each lookup row is sent once to every partition with a matching pair,
so it is never replicated more times than it has pairs. Joins and aggregations whose keys include the partition column
need no further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haunts.plans.hot_keys import HotKeys, find_hot_keys

PARTITION_COLUMN = "_part"

_WORD_BITS = 64


@dataclass(frozen=True)
class PartitionedPairs:
    """``pairs`` split into ``count`` partitions on the ``by`` column, with ``hot`` keys salted across several."""

    pairs: DataFrame
    by: str
    other: str
    count: int
    hot: HotKeys

    @classmethod
    def deal(
        cls, pairs: DataFrame, by: str, other: str, num_partitions: int
    ) -> PartitionedPairs:
        """Assign each pair to a partition. ``pairs`` is read more than once, so it should be materialised."""
        hot_keys = find_hot_keys(pairs, [by])
        shard = pmod(xxhash64(other), hot_keys.shards_of(by)) if hot_keys else lit(0)
        return cls(
            pairs.withColumn(
                PARTITION_COLUMN, _partition_id(by, shard, num_partitions)
            ),
            by,
            other,
            num_partitions,
            hot_keys,
        )

    def join(self, *tables: DataFrame) -> DataFrame:
        """Left-join the pairs to each of ``tables``, keeping ``PARTITION_COLUMN``.

        Each table must be keyed by either ``by`` or ``other``, with at most one row per key.
        """
        joined = self.pairs.repartitionById(self.count, PARTITION_COLUMN)
        for table in tables:
            join_key = self.by if self.by in table.columns else self.other
            joined = joined.join(
                self._copies(table, join_key).repartitionById(
                    self.count, PARTITION_COLUMN
                ),
                [PARTITION_COLUMN, join_key],
                "left",
            )
        return joined

    def _copies(self, table: DataFrame, join_key: str) -> DataFrame:
        if join_key == self.other:
            return self._routed(table)
        num_shards = (
            least(self.hot.shards_of(join_key), lit(self.count)) if self.hot else lit(1)
        )
        replicated = table.withColumn(
            PARTITION_COLUMN, explode(sequence(lit(0), num_shards - 1))
        )
        return replicated.withColumn(
            PARTITION_COLUMN, _partition_id(join_key, col(PARTITION_COLUMN), self.count)
        )

    def _routed(self, table: DataFrame) -> DataFrame:
        """Replicate each row to the partitions that need it, tracking them in bitmasks to keep the shuffle small."""
        partition_bit = expr(f"shiftleft(1L, {PARTITION_COLUMN} % {_WORD_BITS})")
        grouped_by_word = self.pairs.groupBy(
            self.other,
            (col(PARTITION_COLUMN) - col(PARTITION_COLUMN) % _WORD_BITS).alias(
                PARTITION_COLUMN
            ),
        )
        bitmasks = grouped_by_word.agg(bit_or(partition_bit).alias("_bits"))
        bit_positions = explode(sequence(lit(0), lit(min(self.count, _WORD_BITS) - 1)))
        replicated = (
            table.join(bitmasks, self.other)
            .withColumn("_place", bit_positions)
            .filter(getbit("_bits", "_place") == 1)
        )
        return replicated.select(
            *table.columns,
            (col(PARTITION_COLUMN) + col("_place")).alias(PARTITION_COLUMN),
        )


def _partition_id(key_col: str, shard: Column, num_partitions: int) -> Column:
    """Return the partition ID for a key and shard. A hot key's shards map to consecutive partitions."""
    return pmod(F.hash(key_col).cast("long") + shard, lit(num_partitions)).cast("int")
