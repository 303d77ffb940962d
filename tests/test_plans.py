"""Skew-safe operations match their standard Spark equivalents and split hot keys across partitions."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from haunts.plans import joins
from haunts.plans.components import connected_components
from haunts.plans.hot_keys import find_hot_keys
from haunts.plans.joins import common_items, fan_out_join, lookup_join, repeat_rows
from haunts.plans.ordering import nth_largest, ordered_groups, get_result_page, top_k
from haunts.plans.scratch import (
    CHECKPOINT_SETTING,
    LoopState,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from haunts.plans.twins import find_equivalence_classes
from haunts.session import overridden
from tests.support import assert_tables_equal, physical_plan, tuples


def create_skewed_df(spark, num_rows, hot_key=0):
    """Create a DataFrame where a third of the rows have ``hot_key`` as their ``key``."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("long")).otherwise(
        col("id") % 997 + 1
    )
    return spark.range(num_rows, numPartitions=8).select(
        "id", key.alias("key"), (F.hash("id") % 5).alias("value")
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_requires_both_high_row_count_and_high_share(spark):
    assert len(find_hot_keys(create_skewed_df(spark, 600_000), ["key"]).shards) == 1
    assert not find_hot_keys(create_skewed_df(spark, 6_000), ["key"])
    assert not find_hot_keys(
        spark.range(4_000_000).select((col("id") % 20).alias("key")), ["key"]
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_sliced_groups_match_standard_window_functions(spark, as_if_large, hot_key):
    df = create_skewed_df(spark, 3_000, hot_key)
    order_by = [desc("value"), "id"]
    groups = ordered_groups(df, ["key"], order_by)
    assert groups.slices is not None
    groups = (
        groups.position("place")
        .running_sum("so_far", col("value"))
        .previous("before", "id")
    )
    groups = (
        groups.size("size")
        .size("alike", "value")
        .sum("total", col("value"))
        .maximum("last", col("id"))
    )

    key_window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "place": row_number().over(key_window.orderBy(*order_by)).cast("long"),
            "so_far": F.sum("value").over(key_window.orderBy(*order_by)),
            "before": lag("id").over(key_window.orderBy(*order_by)),
            "size": count("*").over(key_window),
            "alike": count("*").over(Window.partitionBy("key", "value")),
            "total": F.sum("value").over(key_window),
            "last": F.max("id").over(key_window),
        }
    )
    assert_tables_equal(
        groups.rows().withColumn("before", col("before.id")), expected_df
    )


def test_row_numbering_spreads_hot_key_across_partitions(spark):
    numbered_df = (
        ordered_groups(create_skewed_df(spark, 600_000), ["key"], ["id"])
        .position("place")
        .rows()
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            get_largest_partition_fraction(numbered_df.filter(col("place") > 0)) < 0.2
        )


def test_aqe_splits_skewed_lookup_join_between_two_aggregations(spark, as_if_large):
    df = create_skewed_df(spark, 300_000)
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(3_000, 6), (6, 3_000), (300, 300)]
)
def test_fan_out_join_is_exact_and_balanced(spark, as_if_large, left_rows, right_rows):
    left_df = create_skewed_df(spark, left_rows)
    right_df = create_skewed_df(spark, right_rows).toDF("other", "key", "other_value")
    joined_df = fan_out_join(left_df, right_df, "key")
    assert_tables_equal(joined_df, left_df.join(right_df, "key"))
    assert get_largest_partition_fraction(joined_df) < 0.3


def test_common_items_preserves_attributes_of_each_side(spark):
    item_rows = [(1, "a", 10), (1, "b", 11), (1, "c", 12), (2, "b", 20), (3, "d", 30)]
    items_df = spark.createDataFrame(item_rows, "who long, item string, n long")
    pairs_df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 3), (1, 4), (3, 3)], "a long, b long"
    )
    common_df = common_items(pairs_df, ("a", "b"), items_df, "who", ["item"])
    common_df = common_df.selectExpr("a", "b", "item", "own.n x", "other.n y")
    assert tuples(common_df) == [
        (1, 2, "b", 11, 20),
        (2, 1, "b", 20, 11),
        (3, 3, "d", 30, 30),
    ]


def test_only_oversized_lists_fall_back_to_item_level_join(spark, monkeypatch):
    fallback_pairs = []
    items_by_owner = {1: "abcd", 2: "b", 3: "bcx", 4: "y"}
    monkeypatch.setattr(joins, "LONGEST_PACKED_LIST", 3)
    monkeypatch.setattr(
        joins,
        "common_items",
        lambda *args: fallback_pairs.append(args[0]) or common_items(*args),
    )
    items_df = spark.createDataFrame(
        [(owner, item) for owner in items_by_owner for item in items_by_owner[owner]],
        "who long, item string",
    )
    pairs_df = spark.createDataFrame(
        [(3, 1), (2, 3), (3, 2), (3, 3), (3, 4), (3, 5)], "a long, b long"
    )
    assert tuples(joins.count_common_items(pairs_df, materialize(items_df))) == [
        (2, 3, 1),
        (3, 1, 2),
        (3, 2, 1),
        (3, 3, 3),
    ]
    assert tuples(fallback_pairs[0]) == [(3, 1)]


def test_repeat_rows_numbers_large_repeat_counts_without_gaps(spark):
    repeated_df = repeat_rows(
        spark.createDataFrame([(1,), (250_001,)], "times long"), col("times"), "n"
    )
    stats_df = repeated_df.groupBy("times").agg(
        count("*"), count_distinct("n"), F.min("n"), F.max("n")
    )
    assert tuples(stats_df) == [
        (1, 1, 1, 1, 1),
        (250_001, 250_001, 250_001, 1, 250_001),
    ]


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = physical_plan(top_k(create_skewed_df(spark, 100), ["key"], ["id"], 10))
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(25).repartition(4)
    pages = [
        tuples(get_result_page(df, [desc("id")], 10, offset))
        for offset in (0, 10, 20, 30)
    ]
    assert [len(page) for page in pages] == [10, 10, 5, 0]
    assert sum(pages, []) == [(n + 1, 24 - n) for n in range(25)]


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(1_000), 1_000)
    edges = [*zip(chain, chain[1:]), *((1_500, n) for n in range(1_000, 1_501))]
    components_df = connected_components(
        spark.range(1_502), spark.createDataFrame(edges, "a long, b long")
    )
    assert tuples(components_df.groupBy("component", "size").count()) == [
        (0, 1_000, 1_000),
        (1_000, 501, 501),
        (1_501, 1, 1),
    ]


def test_equivalence_classes_require_identical_attribute_sets(spark):
    attributes_df = spark.createDataFrame(
        [(5, 1), (5, 2), (3, 2), (3, 1), (4, 1), (6, 1), (6, 2), (6, 3)],
        ["who", "trait"],
    )
    assert tuples(find_equivalence_classes(attributes_df, "who", "twin")) == [
        (3, 3),
        (4, 4),
        (5, 3),
        (6, 6),
    ]


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exit(spark):
    def get_storage_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3))
    assert get_storage_dir(outer_df).parent == Path(
        urlparse(get_checkpoint_root(spark)).path
    )
    with scratch_scope():
        state, current_df, storage_dirs = LoopState(), outer_df, []
        for _ in range(3):
            current_df = state.advance(current_df.select((col("id") + 1).alias("id")))
            storage_dirs.append(get_storage_dir(current_df))
        assert tuples(current_df) == [(3,), (4,), (5,)]
        assert [path.exists() for path in storage_dirs] == [False, False, True]
    assert not storage_dirs[-1].exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///a"}
            )
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_nth_largest_handles_sparse_ids(spark):
    values = sorted(
        [-(2**63), 2**63 - 1, 7, *range(-5, 9000), *range(2**40, 2**40 + 50)],
        reverse=True,
    )
    df = materialize(
        spark.createDataFrame([(value,) for value in [*values, None]], "id long")
    )
    assert [nth_largest(df, "id", n) for n in (1, 30, 9045, len(values))] == [
        values[n] for n in (0, 29, 9044, -1)
    ]
    assert nth_largest(df, "id", 0) is nth_largest(df, "id", len(values) + 1) is None
