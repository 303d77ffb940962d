"""The travel queries in plain DuckDB SQL."""

from haunts.queries.common_sql import BASE_CTES, great_circle_km, prefix_distance_km

_VISIT_WINDOW = "OVER (PARTITION BY user_id ORDER BY created_at, id)"

_LEG_CTES = f"""{BASE_CTES},
stops AS (
    SELECT *, row_number() {_VISIT_WINDOW} AS place FROM located
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND v_gh4 IS NOT NULL),
legs AS (
    SELECT s.*, p.id AS previous_id, p.v_gh4 AS previous_gh4, {great_circle_km("p.", "s.")} AS km,
           (epoch_us(s.created_at) - epoch_us(p.created_at)) / 1e6 AS elapsed,
           h.id IS NOT NULL AS is_known, h.gh4 AS u_gh4, {great_circle_km("h.", "s.")} AS home_km
    FROM stops s LEFT JOIN stops p ON p.user_id = s.user_id AND p.place = s.place - 1
    LEFT JOIN homes h ON h.id = s.user_id)
"""

USER_TRAJECTORIES = f"""{BASE_CTES}
SELECT user_id, checkin_seq, f.id AS checkin_id, venue_id, created_at, f.latitude, f.longitude,
       u.latitude AS u_latitude, u.longitude AS u_longitude
FROM facts f JOIN users u ON u.id = user_id
"""

TRAVEL_MAPS = f"""{_LEG_CTES},
paths AS (
    SELECT user_id, list(struct_pack(created_at, venue_id, latitude, longitude) ORDER BY place) AS path
    FROM stops WHERE year(created_at) = 2023 GROUP BY ALL)
SELECT user_id, latitude AS u_latitude, longitude AS u_longitude, coalesce(path, []) AS path
FROM best_connected JOIN users ON id = user_id LEFT JOIN paths USING (user_id)
"""

HOP_MEDIANS = f"""
SELECT user_id, count(*) AS hops, quantile_disc({prefix_distance_km("geohash", "previous")}, 0.5) AS median_hop_km
FROM (SELECT user_id, geohash, lag(geohash) {_VISIT_WINDOW} AS previous
      FROM timed LEFT JOIN (SELECT id AS venue_id, geohash FROM places) USING (venue_id)
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
WHERE geohash IS NOT NULL AND previous IS NOT NULL GROUP BY user_id
"""

MEDIAN_HOP_DISTANCE = BASE_CTES + HOP_MEDIANS

TRAVEL_SUMMARY = f"""{_LEG_CTES}
SELECT user_id, count(*) AS stops, count(DISTINCT v_gh4) AS cells, coalesce(sum(km), 0) AS total_km,
       max(home_km) AS farthest_km, avg((v_gh4 <> u_gh4)::INTEGER) AS away_share
FROM legs WHERE is_known GROUP BY user_id
"""

AWAY_TRIPS = f"""{_LEG_CTES},
marked AS (
    SELECT *, home_km > 100 AND NOT coalesce(lag(home_km > 100) {_VISIT_WINDOW}, false) AS sets_out
    FROM legs WHERE home_km IS NOT NULL),
numbered AS (SELECT *, (sum(sets_out::INTEGER) {_VISIT_WINDOW})::INTEGER AS trip_seq FROM marked)
SELECT user_id, trip_seq, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS stops,
       max(home_km) AS farthest_km
FROM numbered WHERE home_km > 100 GROUP BY ALL
"""

CELL_FLOWS = f"""{_LEG_CTES}
SELECT previous_gh4 AS from_gh4, v_gh4 AS to_gh4, count(*) AS moves, count(DISTINCT user_id) AS movers,
       quantile_disc(elapsed / 3600, 0.5) AS median_hours
FROM legs WHERE previous_gh4 <> v_gh4 GROUP BY ALL
"""

IMPOSSIBLE_HOPS = f"""{_LEG_CTES}
SELECT id AS checkin_id, user_id, previous_id, km AS distance_km, elapsed AS elapsed_seconds
FROM legs WHERE km > 100 AND (elapsed = 0 OR km / (elapsed / 3600) > 1000)
"""

INFERRED_HOME_CELLS = f"""{BASE_CTES},
counts AS (SELECT user_id, v_gh4, count(*) AS visits FROM located WHERE v_gh4 IS NOT NULL GROUP BY ALL),
inferred AS (
    SELECT user_id, first(v_gh4 ORDER BY visits DESC, v_gh4) AS inferred_gh4, max(visits) / sum(visits) AS share
    FROM counts GROUP BY user_id)
SELECT id AS user_id, gh4 AS u_gh4, inferred_gh4, share,
       CASE WHEN inferred_gh4 IS NULL THEN 'no_evidence' WHEN gh4 IS NULL THEN 'filled'
            WHEN gh4 = inferred_gh4 THEN 'confirmed' ELSE 'differs' END AS status
FROM homes LEFT JOIN inferred i ON i.user_id = id
"""
