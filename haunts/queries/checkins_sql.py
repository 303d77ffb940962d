"""DuckDB SQL equivalents of the check-in queries."""

from haunts.queries.common_sql import (
    BASE_CTES,
    great_circle_km,
    prefix_distance_km,
    common_prefix_length,
)

NORMALIZED_TIMES = f"""{BASE_CTES}
SELECT id, t.created_at,
       CASE WHEN t.created_at IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(c.created_at, ' '), '') = '' THEN 'missing' ELSE 'malformed' END AS status
FROM timed t JOIN checkins c USING (id)
"""

USER_GEO_CELLS = f"""{BASE_CTES}
SELECT id AS user_id, latitude AS u_latitude, longitude AS u_longitude, gh4 AS u_gh4 FROM homes
"""

LOCATED_CHECKINS = f"{BASE_CTES} SELECT * FROM located"

CHECKIN_DISPLACEMENT = f"""{BASE_CTES}
SELECT c.id, {common_prefix_length("c.geohash", "v.geohash")} AS shared_chars,
       {prefix_distance_km("c.geohash", "v.geohash")} AS dst, {great_circle_km("v.", "c.")} AS great_circle_km
FROM reported c LEFT JOIN places v ON v.id = c.venue_id
"""

ENRICHED_CHECKINS = f"{BASE_CTES} SELECT * FROM facts"

CHECKIN_SEQUENCE = f"""{BASE_CTES}
SELECT id, user_id, venue_id, created_at, total_chk, checkin_seq, total_venue_chk FROM facts
"""

RATED_CHECKINS = f"{BASE_CTES} SELECT * FROM rated_facts"

MEAN_RATINGS = """
SELECT user_id, venue_id, avg(rating) AS rating, count(rating) AS rating_count FROM ratings GROUP BY ALL
"""

LAST_VISITS = f"""{BASE_CTES}
SELECT user_id, venue_id, id AS checkin_id, created_at, total_venue_chk, rating FROM rated_facts
QUALIFY checkin_seq = max(checkin_seq) OVER (PARTITION BY user_id, venue_id)
"""
