"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    ceil,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)

from haunts.operators.checkins import (
    filter_valid_checkins,
    user_home_locations,
    venue_cells,
)
from haunts.operators.interactions import PAIR_KEY, visited_pairs
from haunts.operators.network import EDGE_KEY, get_friendships
from haunts.plans.joins import join_wide_rows, fan_out_join, lookup_join, union_by_name
from haunts.plans.ordering import assign_balanced_partitions, parts_needed
from haunts.plans.scratch import materialize

# HyperLogLog sketches of up to 2^14 buckets: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# Target number of edges per task when merging sketches. High-degree users are split into shards.
EDGES_PER_PARTITION = 50_000
EDGES_PER_SHARD = 10_000

# The rank error of a quantile sketch is at most the number of values divided by this.
PERCENTILE_ACCURACY = 40_000


def approx_profile_percentiles(
    rated_visits: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate each user's displacement and rating percentiles. Every estimate is one of the user's values."""
    rating_percentiles = approx_percentile("rating", [0.5, 0.95], accuracy)
    by_user = rated_visits.filter(isnotnull("user_id")).groupBy("user_id")
    return by_user.agg(
        count("dst").alias("dst_count"),
        count("rating").alias("rating_count"),
        approx_percentile("dst", 0.5, accuracy).alias("median_dst"),
        rating_percentiles[0].alias("median_rating"),
        rating_percentiles[1].alias("p95_rating"),
    )


def visitor_summaries(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the check-in count and a sketch of distinct visitors per cell and month."""
    located = lookup_join(
        filter_valid_checkins(checkins, *PAIR_KEY), venue_cells(venues), "venue_id"
    )
    by_cell_month = located.groupBy(
        "v_gh4", trunc(col("created_at").cast("date"), "month").alias("month")
    )
    return by_cell_month.agg(
        count("*").alias("checkins"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"),
    )


def estimate_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct visitors per cell and month, with subtotals and a grand total. Rolled-up columns are null."""
    aggregates = (
        coalesce(F.sum("checkins"), lit(0)).alias("checkins"),
        _estimate_distinct("visitors"),
    )
    groups = summaries.groupingSets(
        [["v_gh4", "month"], ["v_gh4"], ["month"]], "v_gh4", "month"
    )
    return union_by_name(groups.agg(*aggregates), summaries.agg(*aggregates))


def estimate_friend_reach(
    users: DataFrame, checkins: DataFrame, socialgraph: DataFrame
) -> DataFrame:
    """Estimate the number of distinct people and venues within two friendship hops of each user.

    Sketches are propagated along the edges twice, so the cost scales with edges rather than two-hop paths.
    The sketches sent on the second hop are large, so each is shuffled at most once to any task, which merges them
    for users with nearby homes.
    """
    self_loops = users.select(col("id").alias("user_id"), col("id").alias("friend_id"))
    edges = materialize(
        get_friendships(socialgraph, users).select(*EDGE_KEY).unionByName(self_loops)
    )
    venue_sketches = visited_pairs(checkins).groupBy(col("user_id").alias("friend_id"))
    venue_sketches = venue_sketches.agg(
        hll_sketch_agg("venue_id", SKETCH_BITS).alias("venues_reached")
    )
    venue_sketches = self_loops.select("friend_id").join(
        venue_sketches, "friend_id", "left"
    )
    sketch_size = 1 + coalesce(length("venues_reached"), lit(0)) / 4
    one_hop = fan_out_join(
        edges, materialize(venue_sketches), "friend_id", right_size=sketch_size
    ).groupBy("user_id")
    one_hop = one_hop.agg(
        hll_sketch_agg("friend_id", SKETCH_BITS).alias("people"),
        _union_sketches("venues_reached").alias("venues_reached"),
    )
    one_hop = materialize(one_hop.withColumnRenamed("user_id", "friend_id"))
    sketch_columns = ("people", "venues_reached")

    assigned_edges, num_partitions = _partition_by_home(edges, users)
    shards = join_wide_rows(
        assigned_edges, one_hop, ["friend_id"], num_partitions, sketch_size
    ).groupBy("part", "user_id", "is_divided")
    shards = shards.agg(
        count("*").alias("edges"),
        *(_union_sketches(name).alias(name) for name in sketch_columns),
    ).select(
        "user_id",
        "edges",
        *(when(col("is_divided"), col(name)).alias(name) for name in sketch_columns),
        *(
            when(~col("is_divided"), hll_sketch_estimate(name)).alias(f"all_{name}")
            for name in sketch_columns
        ),
    )
    estimates = (
        coalesce(F.max(f"all_{name}"), _estimate_distinct(name)).alias(name)
        for name in sketch_columns
    )
    return shards.groupBy("user_id").agg(
        (F.sum("edges") - 1).alias("friends"), *estimates
    )


def _partition_by_home(edges: DataFrame, users: DataFrame) -> tuple[DataFrame, int]:
    """Return the edges with a partition id (``part``) based on the user's home cell, and the partition count.

    ``is_divided`` flags users whose edges are split into multiple shards.
    """
    shard_counts = edges.groupBy("user_id").agg(
        ceil(count("*") / EDGES_PER_SHARD).alias("lanes")
    )
    shard_id = pmod(xxhash64("friend_id"), "lanes").alias("lane")
    is_sharded = (col("lanes") > 1).alias("is_divided")
    edges = materialize(
        lookup_join(edges, shard_counts, "user_id").select(
            *EDGE_KEY, shard_id, is_sharded
        )
    )
    shard_key = ["user_id", "lane"]
    homes = (
        user_home_locations(users).groupBy("user_id").agg(F.min("u_gh4").alias("home"))
    )
    shards = materialize(
        lookup_join(edges.groupBy(*shard_key).count(), homes, "user_id")
    )
    num_partitions = parts_needed(shards, "count", EDGES_PER_PARTITION)
    assignments = assign_balanced_partitions(
        shards, ["home", *shard_key], "count", num_partitions
    ).select(*shard_key, "part")
    return lookup_join(edges, assignments, shard_key).drop("lane"), num_partitions


def _union_sketches(sketch_column: str) -> Column:
    # A union over only nulls yields an empty sketch of Spark's default size, reducing the precision of later unions.
    return when(count(sketch_column) > 0, hll_union_agg(sketch_column))


def _estimate_distinct(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column)).alias(sketch_column)
