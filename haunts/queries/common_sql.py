"""Shared expressions and CTEs for the DuckDB SQL queries, written for readability over performance."""

from __future__ import annotations

from haunts.functions.geo import GEOHASH_ALPHABET, PREFIX_DISTANCES_KM


def is_valid_point(prefix: str = "") -> str:
    return f"coalesce({prefix}latitude BETWEEN -90 AND 90 AND {prefix}longitude BETWEEN -180 AND 180, false)"


def prefix_distance_km(a: str, b: str) -> str:
    """Return SQL that estimates the distance between two 12-character geohashes from their common prefix."""
    return f"({[*PREFIX_DISTANCES_KM, PREFIX_DISTANCES_KM[-1], PREFIX_DISTANCES_KM[-1]]}::DOUBLE[])[{common_prefix_length(a, b)} + 1]"


def common_prefix_length(a: str, b: str) -> str:
    return (
        "("
        + " + ".join(
            f"(left({a}, {n}) = left({b}, {n}))::INTEGER" for n in range(1, 13)
        )
        + ")"
    )


def great_circle_km(prefix_a: str, prefix_b: str) -> str:
    """Return SQL for the haversine distance between two points, given their coordinate column prefixes."""
    distance_km = f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({prefix_b}latitude - {prefix_a}latitude) / 2), 2)
        + cos(radians({prefix_a}latitude)) * cos(radians({prefix_b}latitude))
        * pow(sin(radians({prefix_b}longitude - {prefix_a}longitude) / 2), 2))))"""
    return f"CASE WHEN NOT ({is_valid_point(prefix_a)} AND {is_valid_point(prefix_b)}) THEN NULL WHEN {distance_km} < 1e-6 THEN 0 ELSE {distance_km} END"


def score(expr: str) -> str:
    return f"round({expr} + 1e-9, 6)"


def rank(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER"


def _with_geohash(table: str) -> str:
    """Return SQL that adds a 12-character ``geohash`` and its four-character prefix ``gh4`` to ``table``."""
    bits = [
        f"(({'xy'[n % 2]} >> {29 - n // 2}) & 1) * {16 >> n % 5}" for n in range(60)
    ]
    characters = (
        f"'{GEOHASH_ALPHABET}'[1 + {' + '.join(bits[n : n + 5])}]"
        for n in range(0, 60, 5)
    )
    x, y = (
        f"CASE WHEN {is_valid_point()} THEN greatest(ceil({scaled_coord} * 2 ** 29) + 2 ** 29 - 1, 0)::BIGINT END"
        for scaled_coord in ("longitude / 180", "latitude / 90")
    )
    return f"""
        SELECT * EXCLUDE (x, y), {" || ".join(characters)} AS geohash, left(geohash, 4) AS gh4
        FROM (SELECT *, {x} AS x, {y} AS y FROM {table})"""


_TIME_PATTERN = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"

BASE_CTES = f"""
WITH RECURSIVE
homes AS ({_with_geohash("users")}),
places AS ({_with_geohash("venues")}),
timed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(created_at, ' '), '{_TIME_PATTERN}') AND trim(created_at) NOT LIKE '0000%'
        THEN try_cast(left(trim(created_at), 26) AS TIMESTAMP) END AS created_at)
    FROM checkins),
usable AS (SELECT * FROM timed WHERE user_id IS NOT NULL AND venue_id IS NOT NULL AND created_at IS NOT NULL),
reported AS ({_with_geohash("timed")}),
located AS (
    SELECT c.id, c.user_id, c.venue_id, v.latitude, v.longitude, c.latitude AS c_latitude,
           c.longitude AS c_longitude, {prefix_distance_km("c.geohash", "v.geohash")} AS dst, v.gh4 AS v_gh4, c.created_at
    FROM reported c LEFT JOIN places v ON v.id = c.venue_id),
facts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS total_chk,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, id) AS checkin_seq,
           count(*) OVER (PARTITION BY user_id, venue_id) AS total_venue_chk
    FROM located),
means AS (SELECT user_id, venue_id, avg(rating) AS rating FROM ratings GROUP BY ALL),
rated_facts AS (SELECT f.*, m.rating FROM facts f LEFT JOIN means m USING (user_id, venue_id)),
pairs AS (
    SELECT user_id, venue_id, count(*) AS visits, max(created_at) AS last_visit, max(rating) AS rating
    FROM timed LEFT JOIN means USING (user_id, venue_id) GROUP BY ALL),
visited AS (SELECT user_id, venue_id FROM pairs WHERE user_id IS NOT NULL AND venue_id IS NOT NULL),
opinions AS (SELECT * FROM pairs WHERE rating IS NOT NULL AND user_id IN (SELECT id FROM users)),
active AS (
    SELECT user_id, count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk,
           (SELECT count(DISTINCT second_user_id) FROM socialgraph WHERE first_user_id = user_id) AS friend_count
    FROM checkins WHERE user_id IN (SELECT id FROM users) GROUP BY user_id),
active_edges AS (
    SELECT first_user_id AS user_id, second_user_id AS friend_id FROM socialgraph
    WHERE first_user_id IN (SELECT user_id FROM active) AND second_user_id IN (SELECT user_id FROM active)),
friendships AS (
    SELECT DISTINCT first_user_id AS user_id, second_user_id AS friend_id FROM socialgraph
    WHERE first_user_id <> second_user_id
      AND first_user_id IN (SELECT id FROM users) AND second_user_id IN (SELECT id FROM users)),
best_connected AS (SELECT user_id FROM active ORDER BY friend_count DESC, user_id LIMIT 10)
"""
