"""Linked profiles are built and read without shuffling the replicated check-in histories."""

import shutil

import pytest

from haunts.jobs import etl
from haunts.models.factors import FactorModel, ALSSettings
from haunts.operators import profiles
from haunts.session import overridden
from haunts.sources.datasets import Dataset
from haunts.sources.tables import read_parquet_sources
from haunts.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    physical_plan,
    list_shuffle_files,
    tuples,
    write_sources,
)

FOLLOWER_IDS = range(1, 60)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Run the ETL on a star graph where every follower links to user 0, who has three check-ins."""
    root = tmp_path_factory.mktemp("star")
    checkin_user_ids = [0, 0, 0, *FOLLOWER_IDS]
    source_dir = write_sources(
        root / "in",
        users=[(user, 1.0, 1.0) for user in set(checkin_user_ids)],
        checkins=[
            (n, user, 7, None, None, None) for n, user in enumerate(checkin_user_ids)
        ],
        socialgraph=[(user, 0) for user in FOLLOWER_IDS],
    )
    tables = read_parquet_sources(spark, source_dir)
    warehouse = Warehouse(spark, str(root / "out"))
    etl.run_etl(tables, warehouse)
    return tables, warehouse


def test_history_is_replicated_only_after_last_shuffle(star):
    tables, warehouse = star
    linked_df = profiles.linked_profiles(warehouse.profiles.read(), tables.socialgraph)
    assert "Generate inline" in physical_plan(linked_df).split("Exchange")[0]
    assert tuples(profiles.link_sizes(linked_df)) == [
        (0, 0, 0),
        *((user, 1, 3) for user in FOLLOWER_IDS),
    ]


def test_publishing_leaves_no_shuffle_files(spark, star, tmp_path):
    initial_files = list_shuffle_files(spark)
    etl.run_etl(star[0], Warehouse(spark, str(tmp_path)))
    assert list_shuffle_files(spark) <= initial_files


@pytest.fixture
def copied(spark, star, tmp_path):
    return Warehouse(spark, str(shutil.copytree(star[1].root.path, tmp_path / "copy")))


def test_ratings_join_does_not_reshuffle_numbered_visits(spark, star, monkeypatch):
    monkeypatch.setattr(etl, "materialize", physical_plan)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        last_stage = etl._load_rated_visits(star[0]).split("Exchange")[0]
    assert "Join" in last_stage and "row_number" in last_stage


def test_large_linked_profiles_are_written_in_batches_without_leaking_shuffle_files(
    spark, star, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_write = Dataset._write
    row_counts = []
    leaked_files = set()

    def spy_write(dataset, df, folder, mode="overwrite"):
        original_write(dataset, df, folder, mode)
        if folder == warehouse.linked_profiles.folder:
            leaked_files.update(list_shuffle_files(spark) - initial_files)
            row_counts.append(spark.read.orc(folder.path).count())

    monkeypatch.setattr(Dataset, "_write", spy_write)
    monkeypatch.setattr(
        profiles,
        "parts_needed",
        lambda *_: max(6 * spark.sparkContext.defaultParallelism, 12),
    )
    initial_files = list_shuffle_files(spark)
    etl.publish_linked_profiles(star[0], warehouse)
    assert len(row_counts) >= 3 and 0 < row_counts[0] < row_counts[-1] / 2
    assert not leaked_files
    assert_tables_equal(
        warehouse.linked_profiles.read(), star[1].linked_profiles.read()
    )


def test_failure_between_batches_preserves_previous_linked_profiles(star, copied):
    published_df = star[1].linked_profiles.read()

    def fail_after_first_batch():
        yield published_df.filter("user_id < 5")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        copied.linked_profiles.publish_waves(fail_after_first_batch())
    assert_tables_equal(copied.linked_profiles.read(), published_df)
    copied.linked_profiles.publish_waves(
        [published_df.filter("user_id < 5"), published_df.filter("user_id = 5")]
    )
    assert_tables_equal(
        copied.linked_profiles.read(), published_df.filter("user_id <= 5")
    )


def test_loading_rated_visits_shuffles_ratings_once(spark, star, monkeypatch):
    monkeypatch.setattr(etl, "materialize", physical_plan)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = etl._load_rated_visits(star[0])
    # Check-ins are shuffled by venue and by user; venues and ratings are shuffled once each.
    assert plan.count("Exchange") == 4
