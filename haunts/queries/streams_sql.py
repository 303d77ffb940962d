"""DuckDB SQL that reproduces the streaming jobs' output after all check-ins have been processed."""

from haunts.queries.common_sql import BASE_CTES, rank

USER_STATES = f"""{BASE_CTES},
latest AS (
    SELECT user_id, created_at AS last_seen, venue_id AS last_venue_id FROM usable
    QUALIFY {rank("user_id", "created_at DESC, id DESC")} = 1),
totals AS (
    SELECT user_id, count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk FROM checkins
    WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT totals.*, last_seen, last_venue_id, gh4 AS last_gh4
FROM totals LEFT JOIN latest USING (user_id) LEFT JOIN places ON id = last_venue_id
"""

TRENDING_VENUES = f"""{BASE_CTES},
counts AS (
    SELECT gh4 AS v_gh4, created_at::DATE - to_days(back::INTEGER) AS window_start, venue_id, count(*) AS visits
    FROM (SELECT *, unnest(range(7)) AS back FROM timed) JOIN places v ON v.id = venue_id
    WHERE created_at IS NOT NULL AND gh4 IS NOT NULL GROUP BY ALL)
SELECT v_gh4, window_start, {rank("v_gh4, window_start", "visits DESC, venue_id")} AS rank, venue_id, visits,
       (sum(visits) OVER (PARTITION BY v_gh4, window_start))::BIGINT AS cell_visits
FROM counts QUALIFY rank <= 3
"""

OUTINGS = f"""{BASE_CTES},
marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 3 HOURS AS opens
    FROM timed WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS outing FROM marked)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS checkins,
       count(DISTINCT venue_id) AS distinct_venues
FROM numbered GROUP BY user_id, outing
"""

FRIEND_MEETINGS = f"""{BASE_CTES}
SELECT a.id AS checkin_id, b.id AS friend_checkin_id, a.user_id, b.user_id AS friend_id, a.venue_id,
       (epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT * FROM socialgraph WHERE first_user_id <> second_user_id)
JOIN usable a ON a.user_id = first_user_id JOIN usable b ON b.user_id = second_user_id AND b.venue_id = a.venue_id
WHERE abs(gap_seconds) <= 3600
"""
