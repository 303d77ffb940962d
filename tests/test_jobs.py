"""Test publishing, pagination, refresh and serving, including reruns and interruptions."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, flatten

from haunts.cli import main
from haunts.jobs import etl
from haunts.queries import profiles_sql, publishing_sql
from haunts.sources.tables import read_parquet_sources
from haunts.sources.warehouse import Warehouse
from tests.support import assert_tables_equal, run_sql, tuples, write_sources

PAGE_SIZE = 16


@pytest.fixture(scope="module")
def paged(spark, odd_folder, tmp_path_factory):
    """Return a warehouse with a page size small enough that most profiles span multiple pages."""
    tables = read_parquet_sources(spark, odd_folder)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("paged")))
    etl.publish_linked_profiles(tables, warehouse, PAGE_SIZE)
    etl.publish_interactions(tables, warehouse)
    return warehouse


def reassemble_paged_lists(linked_profiles):
    lists_by_user = defaultdict(lambda: {"chks": [], "friends": [], "embedded": []})
    for row in linked_profiles.sort_by("page").to_pylist():
        profile = lists_by_user[row["user_id"]]
        profile["chks"] += [visit["id"] for visit in row["chks"] or []]
        profile["friends"] += row["friends"] or []
        friend_profiles = row["friends_profile"] or []
        friend_checkins = [
            (friend["user_id"], visit["id"])
            for friend in friend_profiles
            for visit in friend["chks"]
        ]
        profile["embedded"] = sorted(profile["embedded"] + friend_checkins)
    return lists_by_user


def test_pages_are_bounded_and_reassemble_into_complete_profiles(paged, odd_folder):
    linked_profiles = paged.linked_profiles.read()
    max_sizes = (
        F.max(array_size(column))
        for column in ("chks", "friends", flatten("friends_profile.chks"))
    )
    max_checkins, max_friends, max_friend_checkins = linked_profiles.agg(
        *max_sizes
    ).first()
    assert (max_checkins, max_friends) == (PAGE_SIZE, PAGE_SIZE)
    assert max_friend_checkins < 2 * PAGE_SIZE
    assert reassemble_paged_lists(linked_profiles.toArrow()) == reassemble_paged_lists(
        run_sql(odd_folder, profiles_sql.LINKED_PROFILES)
    )


def test_profiles_are_stored_by_descending_checkin_count(paged):
    files = sorted(Path(paged.profiles.folder.path).glob("*.orc"))
    totals = [
        n
        for file in files
        for n in orc.read_table(file, ["total_chk"])[0].drop_null().to_pylist()
    ]
    assert len(files) > 1
    assert totals == sorted(totals, reverse=True)


def split_checkins_into_batches(tables):
    predicates = [
        "id % 7 > 1 AND (user_id <=> 12) IS FALSE",
        "id % 7 = 0",
        "id % 7 = 1 OR id % 7 > 1 AND user_id = 12",
    ]
    return [
        tables.with_checkins(tables.checkins.filter(predicate))
        for predicate in predicates
    ]


def test_cli_pipeline_runs_end_to_end(spark, small_folder, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, root)
    initial_folder = write_sources(
        tmp_path / "earlier",
        users=[(-5, 1.0, 1.0)],
        checkins=[(1, -5, 1, None, None, None)],
    )
    main(["etl", initial_folder, root])
    main(
        [
            "refresh",
            write_sources(
                tmp_path / "batch", checkins=[(2, -5, 1, None, None, "2024-01-01")]
            ),
            root,
        ]
    )
    assert tuples(warehouse.linked_profiles.read().select("user_id", "total_chk")) == [
        (-5, 2)
    ]

    main(["etl", small_folder, root])
    assert_tables_equal(
        etl.summarize_published(warehouse),
        run_sql(small_folder, publishing_sql.PUBLISHED_SUMMARY),
    )
    assert_tables_equal(
        warehouse.venues.read(), run_sql(small_folder, publishing_sql.VENUE_GEO_CELLS)
    )
    main(["train", root])
    main(["recommend", root, "--output", str(tmp_path / "local")])
    files = sorted((tmp_path / "local").glob("*.orc"))
    sort_keys = [
        (row["user_id"], -row["rating"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert len({user for user, _ in sort_keys}) > warehouse.profiles.read().count() / 2
