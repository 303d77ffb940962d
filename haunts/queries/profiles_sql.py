"""DuckDB SQL equivalents of the profile and cohort queries."""

from haunts.operators.profiles import PAGE_SIZE, VISIT_FIELDS
from haunts.queries.common_sql import BASE_CTES
from haunts.queries.friends_sql import FRIEND_CTES
from haunts.queries.next_venue_sql import decayed_ranking

_PERCENTILES = """
    quantile_disc(dst, 0.5) AS median_dst, quantile_disc(rating, 0.5) AS median_rating,
    quantile_disc(rating, 0.95) AS p95_rating"""

_PROFILE_CTES = f"""{BASE_CTES},
history_pages AS (
    SELECT user_id, (checkin_seq - 1) // {PAGE_SIZE} AS page,
           list(struct_pack({", ".join(VISIT_FIELDS)}) ORDER BY checkin_seq) AS chks
    FROM rated_facts GROUP BY ALL),
friend_pages AS (
    SELECT user_id, (place - 1) // {PAGE_SIZE} AS page,
           coalesce(list(friend_id ORDER BY place) FILTER (friend_id IS NOT NULL), []) AS friends
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friend_id NULLS LAST) AS place
          FROM (SELECT DISTINCT first_user_id AS user_id, second_user_id AS friend_id FROM socialgraph))
    GROUP BY ALL),
headers AS (
    SELECT h.id, h.latitude AS u_latitude, h.longitude AS u_longitude, h.gh4 AS u_gh4, user_id, 0 AS page,
           count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk, {_PERCENTILES}
    FROM rated_facts JOIN homes h ON h.id = user_id GROUP BY ALL),
profiles AS (
    SELECT id, u_latitude, u_longitude, u_gh4, user_id, chks, total_chk, distinct_chk, median_dst, median_rating,
           p95_rating, friends, page
    FROM (SELECT * FROM history_pages FULL JOIN friend_pages USING (user_id, page))
    LEFT JOIN headers USING (user_id, page) WHERE user_id IN (SELECT user_id FROM active))
"""

FRIEND_SETS = f"{_PROFILE_CTES} SELECT * FROM friend_pages"

CHECKIN_HISTORY = f"{_PROFILE_CTES} SELECT * FROM history_pages"

ACTIVITY_COUNTS = """
SELECT user_id, count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk FROM checkins GROUP BY ALL
"""

PROFILE_PERCENTILES = (
    f"{BASE_CTES} SELECT user_id, {_PERCENTILES} FROM rated_facts GROUP BY ALL"
)

USER_PROFILES = f"{_PROFILE_CTES} SELECT * FROM profiles"

LINKED_PROFILES = f"""{_PROFILE_CTES},
copies AS (SELECT *, row_number() OVER (PARTITION BY user_id, friend_id) AS copy FROM active_edges),
entries AS (
    SELECT e.user_id, struct_pack(user_id := friend_id, page := h.page, chks := chks) AS entry,
           sum(len(chks)) OVER (PARTITION BY e.user_id ORDER BY friend_id, copy, h.page) - len(chks) AS start
    FROM copies e JOIN history_pages h ON h.user_id = friend_id),
links AS (
    SELECT user_id, (start // {PAGE_SIZE})::BIGINT AS page,
           list(entry ORDER BY entry.user_id, entry.page) AS friends_profile
    FROM entries GROUP BY ALL)
SELECT * FROM profiles FULL JOIN links USING (user_id, page)
"""

MOST_ACTIVE_USERS = f"""{BASE_CTES}
SELECT user_id, total_chk, distinct_chk, (row_number() OVER (ORDER BY total_chk DESC, user_id))::INTEGER AS rank
FROM active QUALIFY rank <= 10
"""

MOST_CONNECTED_USERS = f"""{BASE_CTES}
SELECT user_id, friend_count, (row_number() OVER (ORDER BY friend_count DESC, user_id))::INTEGER AS rank
FROM active QUALIFY rank <= 10
"""

RATING_TENDENCY = f"""{BASE_CTES},
visits AS (SELECT user_id, rating FROM checkins JOIN opinions USING (user_id, venue_id))
SELECT *, CASE WHEN p95_rating < overall_median THEN 'always_below'
               WHEN median_rating < overall_median THEN 'mostly_below' ELSE 'not_below' END AS tendency
FROM (SELECT user_id, count(*) AS rated_visits, quantile_disc(rating, 0.5) AS median_rating,
             quantile_disc(rating, 0.95) AS p95_rating,
             (SELECT quantile_disc(rating, 0.5) FROM visits) AS overall_median
      FROM visits GROUP BY user_id)
"""

PROFILE_RANKINGS = f"""{FRIEND_CTES}
SELECT * FROM (
    SELECT user_id, 'venue_rec_by_friends' AS question, venue_id AS item_id, score, rank FROM venue_ranking
    UNION ALL SELECT user_id, 'next_venue', venue_id, score, rank FROM ({decayed_ranking("rating")})
    UNION ALL SELECT user_id, 'friends_closeness', friend_id, score, rank FROM closeness)
"""

COHORT_REPORT = f"""{PROFILE_RANKINGS}
WHERE user_id IN (SELECT user_id FROM active ORDER BY total_chk DESC, user_id LIMIT 10)
"""
