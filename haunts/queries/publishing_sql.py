"""DuckDB SQL that reproduces the results of the publishing queries."""

from haunts.queries.common_sql import BASE_CTES, is_valid_point
from haunts.sources.schemas import SOURCE_SCHEMAS


def _is_unknown_id(foreign_key: str, parent_table: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent_table} known WHERE known.id = t.{foreign_key})"


def _is_duplicate(table: str) -> str:
    columns = ", ".join(name for name in SOURCE_SCHEMAS[table].names if name != "id")
    return f"row_number() OVER (PARTITION BY {columns}) > 1"


_QUALITY_CHECKS = {
    "users": {"invalid_point": f"NOT {is_valid_point()}"},
    "venues": {"invalid_point": f"NOT {is_valid_point()}"},
    "checkins": {
        "invalid_point": f"NOT {is_valid_point()}",
        "unreadable_time": "id IN (SELECT id FROM timed WHERE created_at IS NULL)",
        "unknown_user": _is_unknown_id("user_id", "users"),
        "unknown_venue": _is_unknown_id("venue_id", "venues"),
        "repeated_row": _is_duplicate("checkins"),
    },
    "ratings": {
        "unknown_user": _is_unknown_id("user_id", "users"),
        "unknown_venue": _is_unknown_id("venue_id", "venues"),
        "null_rating": "rating IS NULL",
        "never_visited": "NOT EXISTS (SELECT 1 FROM checkins WHERE user_id = t.user_id AND venue_id = t.venue_id)",
        "repeated_row": _is_duplicate("ratings"),
    },
    "socialgraph": {
        "unknown_user": f"{_is_unknown_id('first_user_id', 'users')} OR {_is_unknown_id('second_user_id', 'users')}",
        "self_loop": "first_user_id = second_user_id",
        "repeated_row": _is_duplicate("socialgraph"),
    },
}

SOURCE_QUALITY = BASE_CTES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check_name}' AS problem, count(*) FILTER (is_bad) AS bad_rows,
               count(*) AS total_rows
        FROM (SELECT {condition} AS is_bad FROM {table} t)"""
    for table, checks in _QUALITY_CHECKS.items()
    for check_name, condition in checks.items()
)

COLUMN_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"""
    for table, schema in SOURCE_SCHEMAS.items()
    for column in schema.names
)

STACKED_SOURCES = f"""
SELECT table_name, id, user_id, venue_id, first_user_id, second_user_id, latitude, longitude, created_at, rating
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{table}' AS table_name, * FROM {table}" for table in SOURCE_SCHEMAS)})
"""

_LINK_SIZES_CTE = """
links AS (
    SELECT e.user_id, count(*) AS friends, sum(f.total_chk)::BIGINT AS checkins
    FROM active_edges e JOIN active f ON f.user_id = e.friend_id GROUP BY ALL)
"""

PUBLISHED_SUMMARY = f"""{BASE_CTES}, {_LINK_SIZES_CTE},
rated AS (SELECT user_id, count(rating) AS rated_venues, avg(rating) AS mean_rating FROM pairs GROUP BY ALL)
SELECT user_id, gh4 AS u_gh4, total_chk, distinct_chk, friend_count, rated_venues, mean_rating,
       coalesce(links.friends, 0) AS linked_friends, coalesce(links.checkins, 0) AS linked_checkins
FROM active JOIN homes ON id = user_id JOIN rated USING (user_id) LEFT JOIN links USING (user_id)
"""

VENUE_GEO_CELLS = f"{BASE_CTES} SELECT id, latitude, longitude, gh4 FROM places"

_MATRIX = """
SELECT user_id, venue_id, gh4 AS v_gh4, visits AS total_venue_chk, rating
FROM pairs LEFT JOIN places ON id = venue_id
"""

INTERACTION_MATRIX = BASE_CTES + _MATRIX

INTERACTION_CHANGES = f"""{BASE_CTES},
early AS (SELECT user_id, venue_id, count(*) AS visits FROM timed WHERE created_at < '2024-01-01' GROUP BY ALL)
SELECT m.*, CASE WHEN e.visits IS NULL THEN 'inserted' WHEN e.visits < total_venue_chk THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM ({_MATRIX}) m
LEFT JOIN early e ON e.user_id IS NOT DISTINCT FROM m.user_id AND e.venue_id IS NOT DISTINCT FROM m.venue_id
"""

PROFILE_CHANGES = f"""{BASE_CTES}, {_LINK_SIZES_CTE},
marked AS (SELECT *, row_number() OVER (ORDER BY id DESC) <= ceil(count(*) OVER () / 100) AS is_new FROM rated_facts),
compared AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, is_new ORDER BY checkin_seq) AS old_seq FROM marked)
SELECT user_id, count(*) AS total_chk, count(DISTINCT venue_id) AS distinct_chk,
       quantile_disc(rating, 0.5) AS median_rating, list(id ORDER BY checkin_seq) AS checkin_ids,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change,
       count(*) FILTER (NOT is_new AND old_seq <> checkin_seq) AS renumbered,
       coalesce(max(links.checkins), 0) AS linked_checkins
FROM compared LEFT JOIN links USING (user_id) WHERE user_id IN (SELECT id FROM users) GROUP BY user_id
"""
