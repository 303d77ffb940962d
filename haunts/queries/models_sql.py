"""DuckDB SQL equivalent of the friend blend regression, the only model with a closed-form solution."""

from haunts.queries.common_sql import BASE_CTES

# Solve as two sequential univariate regressions, first partialling own_mean out of both rating and friend_mean.
LEARNED_FRIEND_BLEND = f"""{BASE_CTES},
examples AS (
    SELECT * FROM (
        SELECT rating,
               (SELECT avg(f.rating) FROM active_edges e JOIN opinions f ON f.user_id = e.friend_id
                WHERE e.user_id = o.user_id AND e.friend_id <> o.user_id AND f.venue_id = o.venue_id) AS friend_mean,
               (SELECT avg(s.rating) FROM opinions s
                WHERE s.user_id = o.user_id AND s.venue_id <> o.venue_id) AS own_mean
        FROM opinions o)
    WHERE friend_mean IS NOT NULL AND own_mean IS NOT NULL),
apart AS (SELECT *, friend_mean - own_mean * regr_slope(friend_mean, own_mean) OVER () AS friends_alone FROM examples),
with_friends AS (SELECT *, regr_slope(rating, friends_alone) OVER () AS a FROM apart),
with_own AS (SELECT *, regr_slope(rating - a * friend_mean, own_mean) OVER () AS b FROM with_friends)
SELECT count(*) AS examples, avg(rating - a * friend_mean - b * own_mean) AS intercept, max(a) AS friend_weight,
       max(b) AS own_weight, stddev_pop(rating - a * friend_mean - b * own_mean) AS rmse
FROM with_own
"""
