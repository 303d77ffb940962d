"""DuckDB SQL equivalents of the friend-graph queries that have exact, deterministic results."""

from haunts.queries.common_sql import BASE_CTES, rank

FRIEND_SUGGESTIONS = f"""{BASE_CTES},
candidates AS (
    SELECT a.user_id, b.friend_id, count(*) AS mutual_friends
    FROM friendships a JOIN friendships b ON b.user_id = a.friend_id WHERE a.user_id <> b.friend_id GROUP BY ALL),
scored AS (
    SELECT user_id, friend_id AS candidate_id, mutual_friends,
           (SELECT count(*) FROM visited a JOIN visited b USING (venue_id)
            WHERE a.user_id = c.user_id AND b.user_id = c.friend_id) AS shared_venues
    FROM candidates c ANTI JOIN friendships USING (user_id, friend_id))
SELECT *, {rank("user_id", "mutual_friends DESC, shared_venues DESC, candidate_id")} AS rank
FROM scored QUALIFY rank <= 10
"""

FRIEND_COMPONENTS = f"""{BASE_CTES},
links AS (SELECT * FROM friendships UNION SELECT friend_id, user_id FROM friendships),
labels(user_id, label) USING KEY (user_id) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT friend_id, min(l.label) FROM labels l JOIN links USING (user_id)
    JOIN recurring.labels known ON known.user_id = friend_id WHERE l.label < known.label GROUP BY friend_id)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels
"""

FRIEND_DISTANCE = f"""{BASE_CTES},
reached(user_id, hops, source_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM best_connected
    UNION ALL
    SELECT e.user_id, min(hops) + 1, min(source_id) FROM reached r JOIN friendships e ON e.friend_id = r.user_id
    WHERE e.user_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY e.user_id)
SELECT id AS user_id, hops, source_id FROM users LEFT JOIN reached r ON r.user_id = id
"""

EXACT_FRIEND_REACH = f"""{BASE_CTES},
steps AS (SELECT * FROM friendships UNION SELECT id, id FROM users),
circles AS (SELECT DISTINCT a.user_id, b.friend_id FROM steps a JOIN steps b ON b.user_id = a.friend_id)
SELECT c.user_id, (SELECT count(*) FROM friendships e WHERE e.user_id = c.user_id) AS friends,
       count(DISTINCT friend_id) AS people, count(DISTINCT venue_id) AS venues_reached
FROM circles c LEFT JOIN visited v ON v.user_id = friend_id GROUP BY c.user_id
"""
