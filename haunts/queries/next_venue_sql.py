"""DuckDB SQL equivalents of the next-venue queries."""

from haunts.queries.common_sql import BASE_CTES, rank, score

_AS_OF = "TIMESTAMP '2024-01-25 12:00:00'"


def _decay(event_time: str, as_of: str) -> str:
    return f"exp(floor((epoch_us({event_time}) - epoch_us({as_of})) / 86400e6) / 3000)"


def decayed_ranking(
    weight_column: str, pairs_table: str = "pairs", as_of: str = _AS_OF
) -> str:
    return f"""
    SELECT *, {rank("user_id", "score DESC, venue_id")} AS rank FROM (
        SELECT user_id, venue_id, visits, {score("w / nullif(max(w) OVER (PARTITION BY user_id), 0)")} AS score
        FROM (SELECT *, {weight_column} * {_decay("last_visit", as_of)} AS w FROM {pairs_table})
        WHERE w IS NOT NULL AND venue_id IS NOT NULL AND user_id IN (SELECT id FROM users))"""


NEXT_VENUE_BY_RATING = (
    f"{BASE_CTES} SELECT * EXCLUDE (visits) FROM ({decayed_ranking('rating')})"
)

NEXT_VENUE_BY_VISITS = BASE_CTES + decayed_ranking("visits")

NEXT_VENUE_BY_HOUR = f"""{BASE_CTES},
habits AS (
    SELECT user_id, hour(created_at)::INTEGER AS hour_of_day, venue_id, count(*) AS visits,
           sum({_decay("created_at", _AS_OF)}) AS w
    FROM usable WHERE user_id IN (SELECT id FROM users) GROUP BY ALL),
shares AS (
    SELECT user_id, hour_of_day, (sum(visits) OVER that_hour)::BIGINT AS checkins, venue_id,
           {score("w / sum(w) OVER that_hour")} AS share
    FROM habits WINDOW that_hour AS (PARTITION BY user_id, hour_of_day))
SELECT * FROM shares QUALIFY {rank("user_id, hour_of_day", "share DESC, venue_id")} = 1
"""

NEXT_VENUE_BACKTEST = f"""{BASE_CTES},
targets AS (
    SELECT user_id, venue_id, created_at AS as_of FROM usable WHERE user_id IN (SELECT id FROM users)
    QUALIFY {rank("user_id", "created_at DESC, id DESC")} = 1),
history AS (
    SELECT user_id, c.venue_id, as_of, count(*) AS visits, max(created_at) AS last_visit, max(rating) AS rating
    FROM usable c LEFT JOIN means USING (user_id, venue_id) JOIN targets USING (user_id)
    WHERE created_at < as_of GROUP BY ALL)
SELECT user_id, venue_id, (SELECT count(*) FROM history h WHERE h.user_id = t.user_id) AS history_venues,
       by_rating.rank AS rank_by_rating, by_visits.rank AS rank_by_visits
FROM targets t
LEFT JOIN ({decayed_ranking("rating", "history", "as_of")}) by_rating USING (user_id, venue_id)
LEFT JOIN ({decayed_ranking("visits", "history", "as_of")}) by_visits USING (user_id, venue_id)
WHERE user_id IN (SELECT user_id FROM history)
"""
