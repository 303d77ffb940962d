"""DuckDB SQL equivalents of the friend-based queries."""

from haunts.queries.common_sql import BASE_CTES, prefix_distance_km, rank, score
from haunts.queries.travel_sql import HOP_MEDIANS

_VENUE_RANK = rank("user_id", "score DESC, venue_id")


def _blended_score(friend_rating: str) -> str:
    return score(
        f"""CASE WHEN rating IS NULL THEN {friend_rating} WHEN rating >= {friend_rating} - 1e-9 THEN rating + {friend_rating}
                     ELSE (rating + {friend_rating}) / 2 END"""
    )


FRIEND_CTES = f"""{BASE_CTES},
signal AS (
    SELECT e.user_id, venue_id, count(*) AS votes, avg(rating) AS friend_rating,
           sum(visits)::BIGINT AS friend_visits, sum(rating * visits) / sum(visits) AS weighted_rating
    FROM active_edges e JOIN opinions o ON o.user_id = e.friend_id GROUP BY ALL),
venue_ranking AS (
    SELECT *, {_VENUE_RANK} AS rank FROM (
        SELECT user_id, venue_id, {_blended_score("friend_rating")} AS score
        FROM signal LEFT JOIN opinions USING (user_id, venue_id))),
agreement AS (
    SELECT e.user_id, e.friend_id, count(theirs.rating) AS shared_venues,
           {score("coalesce(sum(theirs.visits * (1 - abs(mine.rating - theirs.rating))), 0)")} AS per_checkin,
           {score("coalesce(sum(1 - abs(mine.rating - theirs.rating)), 0)")} AS per_venue
    FROM (SELECT DISTINCT * FROM active_edges) e
    LEFT JOIN opinions mine ON mine.user_id = e.user_id
    LEFT JOIN opinions theirs ON theirs.user_id = e.friend_id AND theirs.venue_id = mine.venue_id
    GROUP BY ALL),
closeness AS (
    SELECT user_id, friend_id, per_checkin AS score, {rank("user_id", "per_checkin DESC, friend_id")} AS rank
    FROM agreement)
"""

FRIEND_VENUE_SIGNAL = f"{FRIEND_CTES} SELECT * EXCLUDE (weighted_rating) FROM signal"

FRIEND_VENUE_RANKING = f"{FRIEND_CTES} SELECT * FROM venue_ranking"

VISIT_WEIGHTED_FRIEND_RANKING = f"""{FRIEND_CTES}
SELECT *, {_VENUE_RANK} AS rank FROM (
    SELECT user_id, venue_id, friend_visits, {_blended_score("weighted_rating")} AS score
    FROM signal LEFT JOIN opinions USING (user_id, venue_id))
"""

RECOMMENDATION_PAGE = f"""{FRIEND_CTES}
SELECT row_number() OVER (ORDER BY user_id, rank) AS position, user_id, venue_id, score FROM venue_ranking
QUALIFY position BETWEEN 101 AND 200
"""

LOCAL_FRIEND_SUGGESTIONS = f"""{FRIEND_CTES}
SELECT *, {_VENUE_RANK} AS rank FROM (
    SELECT user_id, venue_id, {score("friend_rating")} AS score
    FROM signal ANTI JOIN visited USING (user_id, venue_id)
    JOIN homes h ON h.id = user_id JOIN places v ON v.id = venue_id AND v.gh4 = h.gh4)
QUALIFY rank <= 10
"""

SUGGESTIONS_WITHIN_REACH = f"""{FRIEND_CTES}
SELECT *, {_VENUE_RANK} AS rank FROM (
    SELECT user_id, venue_id, score, {prefix_distance_km("h.geohash", "v.geohash")} AS home_km, median_hop_km AS reach_km
    FROM venue_ranking JOIN ({HOP_MEDIANS}) USING (user_id)
    JOIN homes h ON h.id = user_id JOIN places v ON v.id = venue_id)
WHERE home_km <= reach_km
"""

CLOSEST_FRIENDS_SUGGESTIONS = f"""{FRIEND_CTES}
SELECT *, {_VENUE_RANK} AS rank FROM (
    SELECT c.user_id, venue_id, count(*) AS friends, {score("sum(c.score * rating) / sum(c.score)")} AS score
    FROM closeness c JOIN opinions o ON o.user_id = c.friend_id WHERE c.score > 0 GROUP BY ALL)
ANTI JOIN visited USING (user_id, venue_id)
QUALIFY rank <= 10
"""

FRIEND_CLOSENESS = f"{FRIEND_CTES} SELECT * FROM closeness"

FRIEND_CLOSENESS_BY_VENUE = f"""{FRIEND_CTES}
SELECT user_id, friend_id, shared_venues, per_venue AS score, {rank("user_id", "per_venue DESC, friend_id")} AS rank
FROM agreement
"""

FRIEND_LED_VISITS = f"""{BASE_CTES},
firsts AS (
    SELECT user_id, venue_id, min(created_at) AS first_visit FROM usable
    WHERE user_id IN (SELECT id FROM users) GROUP BY ALL),
marked AS (
    SELECT user_id, EXISTS (
        SELECT 1 FROM friendships e JOIN usable c ON c.user_id = e.friend_id
        WHERE e.user_id = f.user_id AND c.venue_id = f.venue_id
          AND c.created_at < first_visit AND c.created_at >= first_visit - INTERVAL 720 HOURS) AS is_led
    FROM firsts f)
SELECT user_id, count(*) AS first_visits, count(*) FILTER (is_led) AS led_visits, led_visits / first_visits AS led_share
FROM marked GROUP BY user_id
"""
