"""A five-user example with hand-calculated profiles and scores."""

from datetime import datetime

import pytest
from haunts.operators.travel import build_user_trajectories
from haunts.queries.friends import network_from_sources
from haunts.sources.tables import read_parquet_sources
from tests.support import tuples, write_sources

USER_LOCATIONS = {
    1: (42.6, -5.6),
    2: (42.6, -5.6),
    3: (57.64911, 10.40744),
    4: (42.2, -83.4),
    5: (32.81, -96.95),
}
VENUE_LOCATIONS = {
    10: (42.6, -5.6),
    11: (42.61, -5.61),
    12: (57.64911, 10.40744),
    13: (32.81, -96.95),
}
CHECKINS = [
    (1, 10, "2020-01-01 12:00:00"),
    (1, 10, "2020-01-09 12:00:00"),
    (1, 11, "2020-01-05 00:00:00"),
    (2, 10, "2020-01-02 00:00:00"),
    (2, 11, "2020-01-03 00:00:00"),
    (2, 11, "2020-01-03 00:00:00"),
    (3, 10, "2020-01-04 00:00:00"),
    (3, 12, "2020-01-11 06:00:00"),
    (5, 13, "2020-01-06 00:00:00"),
]
RATINGS = [
    (1, 10, 5),
    (1, 10, 4),
    (1, 11, 2),
    (2, 10, 4),
    (2, 11, 5),
    (3, 10, 3),
    (3, 12, 4),
    (4, 10, 5),
    (5, 13, 1),
]
EDGES = [(1, 2), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (3, 4)]
AS_OF = datetime(2020, 1, 10)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("example"),
        users=[(user, *coords) for user, coords in USER_LOCATIONS.items()],
        venues=[(venue, *coords) for venue, coords in VENUE_LOCATIONS.items()],
        checkins=[
            (n, user, venue, *VENUE_LOCATIONS[venue], time)
            for n, (user, venue, time) in enumerate(CHECKINS, 1)
        ],
        ratings=RATINGS,
        socialgraph=EDGES,
    )


@pytest.fixture(scope="module")
def network(spark, folder):
    return network_from_sources(read_parquet_sources(spark, folder))


def collect_ranked_lists(ranking_df, item_col):
    items_by_user = {}
    for row in ranking_df.orderBy("rank").collect():
        items_by_user.setdefault(row.user_id, []).append((row[item_col], row.score))
    return items_by_user


def test_trajectory_time_range_includes_start_and_excludes_end(spark, folder):
    tables = read_parquet_sources(spark, folder)
    trajectories_df = build_user_trajectories(
        tables.users,
        tables.venues,
        tables.checkins,
        datetime(2020, 1, 4),
        datetime(2020, 1, 6),
    )
    assert tuples(trajectories_df.select("user_id", "checkin_seq", "checkin_id")) == [
        (1, 2, 3),
        (3, 1, 7),
    ]
