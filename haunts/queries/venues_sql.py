"""Brute-force implementations of the venue queries in plain DuckDB SQL."""

from haunts.queries.common_sql import BASE_CTES, great_circle_km, rank, score

_VISITOR_COUNT_CTES = f"{BASE_CTES}, audiences AS (SELECT venue_id, count(*) AS visitors FROM visited GROUP BY ALL)"

VENUE_PROFILES = f"""{BASE_CTES}
SELECT *, CASE WHEN v_gh4 IS NOT NULL THEN {rank("v_gh4", "visitors DESC, venue_id")} END AS cell_rank FROM (
    SELECT id AS venue_id, gh4 AS v_gh4, coalesce(sum(p.visits), 0)::BIGINT AS visits, count(user_id) AS visitors,
           count(user_id) FILTER (p.visits >= 2) AS repeat_visitors, avg(rating) AS mean_rating,
           max(p.last_visit) AS last_visit
    FROM places LEFT JOIN pairs p ON p.venue_id = id GROUP BY id, gh4)
"""

VENUE_TRANSITIONS = f"""{BASE_CTES},
steps AS (
    SELECT user_id, lag(venue_id) OVER history AS from_venue_id, venue_id AS to_venue_id,
           created_at <= lag(created_at) OVER history + INTERVAL 24 HOURS AS is_soon
    FROM usable WINDOW history AS (PARTITION BY user_id ORDER BY created_at, id))
SELECT *, moves / sum(moves) OVER (PARTITION BY from_venue_id) AS probability,
       {rank("from_venue_id", "moves DESC, to_venue_id")} AS rank
FROM (SELECT from_venue_id, to_venue_id, count(*) AS moves, count(DISTINCT user_id) AS movers
      FROM steps WHERE is_soon AND from_venue_id <> to_venue_id GROUP BY ALL)
"""

COLD_START_RECOMMENDATIONS = f"""{_VISITOR_COUNT_CTES}
SELECT *, {rank("user_id", "visitors DESC, venue_id")} AS rank FROM (
    SELECT h.id AS user_id, venue_id, gh4 AS u_gh4, visitors
    FROM homes h JOIN places v USING (gh4) JOIN audiences ON venue_id = v.id
    WHERE h.id NOT IN (SELECT user_id FROM opinions))
ANTI JOIN visited USING (user_id, venue_id)
QUALIFY rank <= 10
"""

NEAREST_VENUES = f"""
SELECT *, {rank("user_id", "round(distance_km, 6), venue_id")} AS rank
FROM (SELECT u.id AS user_id, v.id AS venue_id, {great_circle_km("u.", "v.")} AS distance_km
      FROM users u JOIN venues v ON v.latitude BETWEEN u.latitude - 0.2 AND u.latitude + 0.2)
WHERE distance_km <= 20 QUALIFY rank <= 10
"""

VENUE_DISTRICTS = f"""
WITH RECURSIVE
near AS (
    SELECT a.id AS venue_id, b.id AS other_id
    FROM venues a JOIN venues b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE {great_circle_km("a.", "b.")} <= 0.2),
counted AS (SELECT venue_id, count(*) AS neighbours FROM near GROUP BY ALL),
labels(core_id, label) USING KEY (core_id) AS (
    SELECT venue_id, venue_id FROM counted WHERE neighbours >= 5
    UNION ALL
    SELECT other_id, min(l.label) FROM labels l JOIN near ON venue_id = l.core_id
    JOIN recurring.labels known ON known.core_id = other_id WHERE l.label < known.label GROUP BY other_id)
SELECT venue_id, count(*) AS neighbours,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(label) AS district_id
FROM near LEFT JOIN labels ON core_id = other_id GROUP BY venue_id
"""

SIMILAR_VENUES = f"""{_VISITOR_COUNT_CTES},
shared AS (
    SELECT a.venue_id, b.venue_id AS other_venue_id, count(*) AS shared_visitors
    FROM visited a JOIN visited b USING (user_id) WHERE a.venue_id <> b.venue_id GROUP BY ALL HAVING count(*) >= 2)
SELECT *, {rank("venue_id", "score DESC, other_venue_id")} AS rank FROM (
    SELECT s.*, {score("shared_visitors / sqrt(a.visitors * b.visitors)")} AS score
    FROM shared s JOIN audiences a ON a.venue_id = s.venue_id JOIN audiences b ON b.venue_id = other_venue_id)
QUALIFY rank <= 10
"""

SIMILAR_USERS = f"""{BASE_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM visited QUALIFY size >= 5)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_venues,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (venue_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
"""

EXACT_CELL_VISITORS = f"""{BASE_CTES}
SELECT v_gh4, month, count(*) AS checkins, count(DISTINCT user_id) AS visitors
FROM (SELECT gh4 AS v_gh4, date_trunc('month', created_at)::DATE AS month, user_id
      FROM usable JOIN places v ON v.id = venue_id WHERE gh4 IS NOT NULL)
GROUP BY CUBE (v_gh4, month)
"""
