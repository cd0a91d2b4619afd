"""DuckDB reference SQL for the queries in ``streams``."""

from mutuals.plans.shared_sql import (
    EDGES,
    FILES,
    FINAL_EDGES,
    PROBABILITY,
    PROFILE_EVENTS,
    USABLE_EVENTS,
    top_n_sql,
    candidates_sql,
    join_profiles_sql,
)

_HOUR = 3_600_000_000
_DELAY = "epoch_us(received_at) - epoch_us(event_time)"
_ADDS = f"{USABLE_EVENTS}, adds AS (SELECT * FROM usable_events WHERE kind = 'add')"

STREAM_FRIEND_FILE_INGEST = f"""
WITH {FILES} SELECT user_id, friend_id, count(*) AS times_listed FROM file_links GROUP BY ALL"""

STREAM_RECOMMENDATIONS = f"""
WITH {FINAL_EDGES} SELECT * FROM {top_n_sql(candidates_sql("final_edges"), 3)}"""

STREAM_PROFILE_UPSERTS = f"""
WITH {PROFILE_EVENTS}
SELECT user_id, gender, age, city, education, event_time AS updated_at
FROM last_profile_events WHERE kind = 'upsert'
UNION ALL SELECT *, NULL FROM profiles ANTI JOIN last_profile_events USING (user_id)"""

STREAM_SCORE_NEW_FRIENDS = f"""
WITH {EDGES}, {_ADDS},
pairs AS (SELECT event_id, user_id, friend_id AS candidate_id FROM adds)
SELECT event_id, p.user_id, candidate_id AS friend_id,
       (SELECT count(*) FROM edges a JOIN edges b ON a.friend_id = b.user_id
        WHERE a.user_id = p.user_id AND b.friend_id = p.candidate_id) AS mutual_count,
       {PROBABILITY} AS probability
FROM {join_profiles_sql("pairs")}"""

STREAM_FRIEND_ACTIVITY = f"""
WITH {USABLE_EVENTS}
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes,
       count(DISTINCT user_id) AS active_users
FROM usable_events WHERE {_DELAY} <= {_HOUR} GROUP BY ALL"""

STREAM_TRENDING_ACCOUNTS = f"""
WITH {_ADDS},
counted AS (
    SELECT to_timestamp((floor(epoch(event_time) / 21600) - back) * 21600) AS window_start,
           friend_id, count(DISTINCT user_id) AS new_followers
    FROM adds, range(4) slides(back) WHERE {_DELAY} <= {24 * _HOUR} GROUP BY ALL)
SELECT *, (row_number() OVER (
    PARTITION BY window_start ORDER BY new_followers DESC, friend_id))::INT AS rank
FROM counted QUALIFY rank <= 10"""

STREAM_ADD_BURSTS = f"""
WITH {_ADDS},
marked AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY user_id ORDER BY event_time) AS pause
    FROM adds WHERE {_DELAY} <= {24 * _HOUR}),
numbered AS (
    SELECT *, count(*) FILTER (pause > {_HOUR // 6}) OVER (
        PARTITION BY user_id ORDER BY event_time) AS sitting
    FROM marked)
SELECT user_id, min(event_time) AS first_add_at, max(event_time) AS last_add_at,
       count(*) AS add_count, count(DISTINCT friend_id) AS people_added
FROM numbered GROUP BY user_id, sitting HAVING people_added >= 15"""

STREAM_SUGGESTION_CONVERSIONS = f"""
WITH {_ADDS},
timely AS (SELECT * FROM adds WHERE {_DELAY} <= {7 * 24 * _HOUR})
SELECT showing_id, s.user_id, candidate_id, shown_at, min(event_time) AS added_at
FROM shown_pairs s LEFT JOIN timely a ON a.user_id = s.user_id AND a.friend_id = s.candidate_id
    AND epoch_us(event_time) - epoch_us(shown_at) BETWEEN 0 AND {24 * _HOUR}
WHERE s.user_id IS NOT NULL AND candidate_id IS NOT NULL
    AND epoch_us(s.received_at) - epoch_us(shown_at) <= {7 * 24 * _HOUR}
GROUP BY ALL"""
