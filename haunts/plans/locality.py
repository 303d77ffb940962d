"""Label propagation that clusters related users and venues so they can be co-located in one task.

The labels only affect partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, shiftleft, when

from haunts.plans.pair_parts import PARTITION_COLUMN, PartitionedPairs
from haunts.session import get_shuffle_partitions

# With fewer rounds, a large town stays fragmented into many clusters that end up in different tasks.
_PROPAGATION_ROUNDS = 2


def propagate_locality_labels(
    pairs: DataFrame, num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ``user_id, label, pairs`` and ``venue_id, label, pairs``, where paired IDs tend to share a label.

    Each user's label is initialised from one of their venues. Venues and users then alternately adopt their
    neighbours' most frequent label. Votes are counted locally in ``num_partitions`` partitions, so each round
    shuffles only labels. If one action computes both results, all rounds reuse a single shuffle of ``pairs``
    per side. ``pairs`` should be materialised.
    """
    num_partitions = num_partitions or get_shuffle_partitions(pairs.sparkSession)
    pairs = pairs.select("user_id", "venue_id").filter(
        isnotnull("user_id") & isnotnull("venue_id")
    )
    by_user = PartitionedPairs.deal(pairs, "user_id", "venue_id", num_partitions)
    by_venue = PartitionedPairs.deal(pairs, "venue_id", "user_id", num_partitions)
    user_labels = (
        by_user.join()
        .groupBy(PARTITION_COLUMN, "user_id")
        .agg(F.min(F.hash("venue_id")).alias("label"))
    )
    user_labels = user_labels.groupBy("user_id").agg(F.min("label").alias("label"))
    for _ in range(_PROPAGATION_ROUNDS):
        user_labels = _vote_on_labels(by_user, _vote_on_labels(by_venue, user_labels))
    return user_labels, _vote_on_labels(by_venue, user_labels)


def _vote_on_labels(pairs: PartitionedPairs, neighbour_labels: DataFrame) -> DataFrame:
    key_col = pairs.by
    votes = (
        pairs.join(neighbour_labels.select(pairs.other, "label"))
        .groupBy(PARTITION_COLUMN, key_col, "label")
        .agg(count("*").alias("pairs"))
    )
    if not pairs.hot:
        return _most_frequent_label(votes, PARTITION_COLUMN, key_col).drop(
            PARTITION_COLUMN
        )
    # A hot key spans several partitions, so all of its labels must be kept for the global aggregation.
    candidates = _most_frequent_label(
        votes,
        PARTITION_COLUMN,
        key_col,
        when(pairs.hot.contains(key_col), col("label")).alias("contender"),
    )
    return _most_frequent_label(
        candidates.groupBy(key_col, "label").agg(F.sum("pairs").alias("pairs")), key_col
    )


def _most_frequent_label(votes: DataFrame, *by: Column | str) -> DataFrame:
    """Return each group's ``label`` with the most ``pairs``, and its total pair count. Ties go to the largest label."""
    # Pack the count and label into one long to avoid the sort that taking the max of a struct would need.
    packed_max = F.max(shiftleft("pairs", 32) + col("label") + 2**31)
    return votes.groupBy(*by).agg(
        (packed_max % 2**32 - 2**31).cast("int").alias("label"),
        F.sum("pairs").alias("pairs"),
    )
