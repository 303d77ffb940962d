"""DuckDB SQL equivalents of the serving queries, excluding the parts that require a fitted model."""

from haunts.queries.common_sql import BASE_CTES
from haunts.queries.profiles_sql import PROFILE_RANKINGS

PUBLISHED_TRAVEL_MAPS = f"""{BASE_CTES}
SELECT user_id, friend_count, checkin_seq, f.id AS checkin_id, venue_id, created_at, f.latitude, f.longitude,
       u.latitude AS u_latitude, u.longitude AS u_longitude
FROM facts f JOIN best_connected USING (user_id) JOIN active USING (user_id) JOIN users u ON u.id = user_id
"""

_LAST_WEEK_USERS = """(
    SELECT DISTINCT user_id FROM timed
    WHERE user_id IS NOT NULL AND created_at >= '2024-01-18 12:00:00' AND created_at < '2024-01-25 12:00:00')"""

ANSWERS_WITHOUT_MODEL = f"""{PROFILE_RANKINGS}
WHERE user_id IN {_LAST_WEEK_USERS}
UNION ALL SELECT user_id, 'no_profile', NULL, NULL, NULL FROM {_LAST_WEEK_USERS} ANTI JOIN active USING (user_id)
"""

ERASURE_AUDIT = f"""{BASE_CTES},
everyone AS (
    FROM (SELECT id AS who FROM users UNION SELECT user_id FROM checkins UNION SELECT user_id FROM ratings
          UNION SELECT first_user_id FROM socialgraph UNION SELECT second_user_id FROM socialgraph)
    WHERE who IS NOT NULL),
gone AS (SELECT who FROM everyone WHERE who IN (FROM best_connected) OR who NOT IN (SELECT id FROM users)),
edges AS (
    SELECT first_user_id AS a, second_user_id AS b FROM socialgraph
    WHERE NOT EXISTS (FROM gone WHERE who = first_user_id) AND NOT EXISTS (FROM gone WHERE who = second_user_id)),
listings AS (FROM edges WHERE a IN (SELECT user_id FROM active)),
kept AS (
    SELECT who, (SELECT count(*) FROM checkins WHERE user_id = who) AS own FROM everyone ANTI JOIN gone USING (who))
SELECT who AS user_id, false AS erased,
       1 + own + (SELECT count(*) FROM ratings WHERE user_id = who)
               + (SELECT count(*) FROM edges WHERE a = who OR b = who) AS raw_rows,
       (SELECT count(*) FROM pairs p WHERE p.user_id = who) AS matrix_rows, own AS own_checkins,
       (SELECT count(DISTINCT a) FROM listings WHERE b = who) AS listed_by,
       own * (SELECT count(*) FROM listings WHERE b = who) AS embedded_checkins,
       who IN (SELECT o.user_id FROM opinions o) AS has_factors
FROM kept
UNION ALL SELECT who, true, 0, 0, 0, 0, 0, false FROM gone
"""
