"""A small test dataset with dirty data and key skew. All values, including the malformed timestamps, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

HOT_USER_ID = 7
HOT_VENUE_ID = 7
HOT_FRIEND_ID = 2**40

# One typical town, plus towns that span the equator, the date line and the North Pole.
TOWN_CENTERS = [(42.6, -5.6), (0.0, 30.0), (-17.0, 180.0), (90.0, 0.0)]

EDGE_CASE_COORDINATES = [
    (None, None),
    (1.0, None),
    (math.nan, 2.0),
    (-999.0, -999.0),
    (91.0, 0.0),
    (0.0, 0.0),
    (-90.0, -180.0),
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "   ",
    "n/a",
    "0000-00-00 00:00:00",
    "2023-02-30 10:00:00",
    "2023-05-01 24:00:00",
    "01/05/2023 08:05",
    "2023年05月01日",
    "sync failed; " * 600,
    "2023-05-01",
    " 2023-05-01 00:00  ",
    "2023-05-01T00:00:00.000",
    "2023-09-30 23:59:59.9999999",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2024-01-25 06:00:00",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the five source tables. The hot user, venue and friend each cover about a third of a table's rows."""
    rng = random.Random(1)
    user_ids = [-3, 0, *range(2, 44), HOT_FRIEND_ID]
    venue_ids = [-1, 0, *range(2, 90), 2**35]
    users = _generate_location_rows(rng, user_ids) + [
        (n, *TOWN_CENTERS[0]) for n in range(100, 130)
    ]
    venues = _generate_location_rows(rng, venue_ids)

    def sample_id(ids: list[int], hot_id: int) -> int | None:
        return rng.choices([hot_id, rng.choice(ids), None, 999], [33, 62, 2, 3])[0]

    def sample_user_venue_pair() -> tuple[int | None, int | None]:
        user = sample_id(user_ids, HOT_USER_ID)
        use_all_venues = user in (None, HOT_USER_ID) or rng.random() < 0.1
        return user, sample_id(
            venue_ids if use_all_venues else venue_ids[user % 4 : 48 : 4], HOT_VENUE_ID
        )

    visits = []
    venue_locations = {venue[0]: venue[1:] for venue in venues}
    for _ in range(1200):
        user, venue = sample_user_venue_pair()
        reported_location = rng.choice(
            [
                venue_locations.get(venue, (None, None)),
                _random_point_near(rng, rng.choice(TOWN_CENTERS)),
                *EDGE_CASE_COORDINATES[:1],
            ]
        )
        visits.append(
            (
                user,
                venue,
                *reported_location,
                _random_timestamp(rng, is_latecomer=user in range(36, 44)),
            )
        )
    visits += rng.sample(visits, 40) + [
        (100, None, None, None, "n/a"),
        (101, 3, math.nan, 0.0, "2024-01-30"),
    ]

    ratings = [
        (
            *sample_user_venue_pair(),
            rng.choice([None, 0, 1, 2, 3, 3, 4, 4, 5, 5, 17, -2]),
        )
        for _ in range(900)
    ]
    ratings = [
        (user, venue, 0 if user == 9 else rating) for user, venue, rating in ratings
    ]

    edges = [
        (sample_id(user_ids, HOT_USER_ID), sample_id(user_ids, HOT_FRIEND_ID))
        for _ in range(400)
    ]
    edges += [
        (2, 2),
        (100, 2),
        *((n + 1, n) for n in range(100, 111)),
        *((n, n + 1) for n in range(113, 128)),
    ]
    checkins = [(2**33 + 3 * n, *visit) for n, visit in enumerate(visits)]
    return {
        "users": users,
        "venues": venues,
        "checkins": checkins,
        "ratings": ratings,
        "socialgraph": edges,
    }


def _generate_location_rows(rng: random.Random, ids: list[int]) -> list[tuple]:
    edge_cases_by_id = dict(zip(range(20, 40), EDGE_CASE_COORDINATES))
    return [
        (n, *(edge_cases_by_id.get(n) or _random_point_near(rng, TOWN_CENTERS[n % 4])))
        for n in ids
    ]


def _random_point_near(
    rng: random.Random, center: tuple[float, float]
) -> tuple[float, float]:
    if rng.random() < 0.2:
        return center
    latitude = center[0] + rng.gauss(0, 0.002)
    longitude = (
        rng.uniform(-180, 180) if center[0] == 90 else center[1] + rng.gauss(0, 0.002)
    )
    return round(min(latitude, 180 - latitude), 6), round(
        (longitude + 180) % 360 - 180, 6
    )


def _random_timestamp(rng: random.Random, is_latecomer: bool) -> str | None:
    """Sample mostly from half-hour slots on a few days, so timestamps tie and gaps hit thresholds exactly."""
    if not is_latecomer and rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    days = (
        [240, 273, 274, 365, 395]
        if is_latecomer
        else [-30, 0, 30, 70, 71, 150, 210, 240, 273, 274, 308, 365, 395]
    )
    return str(
        datetime(2023, 1, 1)
        + timedelta(days=rng.choice(days), minutes=30 * rng.randrange(30))
    )
