"""Test geohash, distance, time and score functions against plain Python references."""

import math
import random
from datetime import datetime, timedelta, timezone
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, struct

from haunts.functions import geo, scores, times

POINT_PAIR_SCHEMA = (
    "latitude double, longitude double, c_latitude double, c_longitude double"
)


def evaluate_expression(spark, rows, schema, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def encode_geohash_by_bisection(latitude, longitude):
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for n in range(60):
        midpoint = sum(ranges[n % 2]) / 2
        is_upper = (longitude, latitude)[n % 2] > midpoint
        ranges[n % 2][not is_upper] = midpoint
        bits += "01"[is_upper]
    return "".join(
        geo.GEOHASH_ALPHABET[int(bits[n : n + 5], 2)] for n in range(0, 60, 5)
    )


def test_geohash_matches_known_values(spark):
    expected = {
        (42.6, -5.6): "ezs4",
        (57.64911, 10.40744): "u4pr",
        (0.0, 0.0): "7zzz",
        (90.0, 180.0): "zzzz",
        (-90.0, -180.0): "0000",
        (None, 0.0): None,
        (0.0, math.nan): None,
        (90.1, 0.0): None,
        (0.0, -math.inf): None,
        (-999.0, -999.0): None,
    }
    actual = evaluate_expression(
        spark,
        list(expected),
        "latitude double, longitude double",
        geo.geohash(geo.point_from_columns()),
    )
    assert actual == list(expected.values())


def test_geohash_matches_bisection_including_cell_boundaries(spark):
    rng = random.Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    for n in range(-511, 512, 7):
        corner = (n * 180 / 1024, n * 360 / 1024)
        points += [
            corner,
            *(
                tuple(math.nextafter(c, direction) for c in corner)
                for direction in (-math.inf, math.inf)
            ),
        ]
    actual = evaluate_expression(
        spark,
        points,
        "latitude double, longitude double",
        geo.geohash(geo.point_from_columns(), 12),
    )
    assert actual == [encode_geohash_by_bisection(*point) for point in points]


def test_geohash_rejects_invalid_length(spark):
    with pytest.raises(ValueError, match="1 to 12"):
        geo.geohash(geo.point_from_columns(), 13)


def test_shared_prefix_length_matches_string_comparison(spark):
    rng, pairs = random.Random(0), []
    for _ in range(2000):
        latitude = rng.uniform(-60, 60)
        longitude = rng.uniform(-150, 150)
        max_offset = 10 ** rng.uniform(-8, 1.4)
        pairs.append(
            (
                latitude,
                longitude,
                latitude + max_offset * rng.random(),
                longitude - max_offset * rng.random(),
            )
        )
    expected = [
        len(
            commonprefix(
                [
                    encode_geohash_by_bisection(*pair[:2]),
                    encode_geohash_by_bisection(*pair[2:]),
                ]
            )
        )
        for pair in pairs
    ]
    assert set(expected) == set(range(13))
    assert (
        evaluate_expression(
            spark,
            pairs,
            POINT_PAIR_SCHEMA,
            geo.shared_prefix_length(
                geo.point_from_columns(), geo.point_from_columns("c_")
            ),
        )
        == expected
    )


def test_prefix_distances(spark):
    distances = {
        (42.6, -5.6, 42.6, -5.6): 0.0006,
        (42.6, -5.6, 42.61, -5.61): 3.803,
        (0.0001, 30.0, -0.0001, 30.0): 20000.0,
        (42.6, -5.6, None, None): None,
        (1e300, -5.6, 42.6, -5.6): None,
    }
    for a, b in (
        (geo.point_from_columns(), geo.point_from_columns("c_")),
        (geo.point_from_columns("c_"), geo.point_from_columns()),
    ):
        assert evaluate_expression(
            spark, list(distances), POINT_PAIR_SCHEMA, geo.prefix_distance_km(a, b)
        ) == list(distances.values())


def test_great_circle_distances(spark):
    km_per_degree = 6371 * math.pi / 180
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 0.0, -10.0, 180.0),
        (90.0, 5.0, 90.0, -60.0),
        (0.0, 0.0, 91.0, 0.0),
    ]
    actual = evaluate_expression(
        spark,
        pairs,
        POINT_PAIR_SCHEMA,
        geo.great_circle_km(geo.point_from_columns(), geo.point_from_columns("c_")),
    )
    assert actual == [
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        0.0,
        None,
    ]


def test_parse_time_accepts_valid_timestamps(spark):
    expected = {
        "2023-05-01": datetime(2023, 5, 1),
        "  2023-05-01 08:05 ": datetime(2023, 5, 1, 8, 5),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-05-01 08:05:01.5": datetime(2023, 5, 1, 8, 5, 1, 500000),
        "2023-05-01 08:05:01.99999999999999": datetime(2023, 5, 1, 8, 5, 1, 999999),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    for parsed in (
        times.parse_time("text"),
        times.parse_time(times.parse_time("text")),
    ):
        assert evaluate_expression(
            spark, [(text,) for text in expected], "text string", parsed
        ) == list(expected.values())


def test_parse_time_returns_null_for_malformed_timestamps(spark):
    # These inputs are synthetic and intentionally malformed.
    texts = [
        None,
        "",
        "now",
        "2023",
        "2023-05",
        "2023-5-1",
        "2023-02-29",
        "2023-13-01",
        "0000-00-00",
        "0000-01-01",
    ]
    texts += [
        "2023-05-01 24:00",
        "2023-05-01 10:60",
        "2023-05-01 10:00:60",
        "2023-05-01 10",
        "2023-05-01t10:00",
    ]
    texts += [
        "2023-05-01 10:00:00Z",
        "2023-05-01 10:00:00.",
        "2023-05-01\n",
        "\t2023-05-01",
        "２０２３-05-01",
    ]
    assert evaluate_expression(
        spark, [(text,) for text in texts], "text string", times.parse_time("text")
    ) == [None] * len(texts)


def test_time_differences_ignore_daylight_saving_and_round_down(spark):
    origin = datetime(2023, 3, 12, 2, 30)
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-48, -6, 0, 24, 6000)
        for micros in (-1, 0, 1)
    ]
    rows = [(origin + delta,) for delta in deltas]
    start = times.timestamp_literal(origin)
    time = col("time")
    differences = struct(
        times.whole_days_since(start, time), times.seconds_between(start, time)
    )
    actual = evaluate_expression(spark, rows, "time timestamp_ntz", differences)
    assert actual == [(delta.days, delta.total_seconds()) for delta in deltas]


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2023, 1, 1, tzinfo=timezone.utc))


def test_scores_are_stable_under_floating_point_error(spark):
    halfway = 0.0078125
    values = [(math.nextafter(halfway, 0),), (halfway,), (math.nextafter(halfway, 1),)]
    assert (
        evaluate_expression(
            spark, values, "value double", scores.round_score(col("value"))
        )
        == [0.007813] * 3
    )
    pairs = [(None, 3.0), (3.0, math.nextafter(3, 4)), (2.0, 3.0)]
    blended = scores.blended_rating(col("own"), col("friends"))
    assert evaluate_expression(
        spark, pairs, "own double, friends double", blended
    ) == pytest.approx([3, 6, 2.5])
