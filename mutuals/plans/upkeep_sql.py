"""DuckDB reference SQL for the queries in ``upkeep``."""

from mutuals.plans.shared_sql import (
    EDGES,
    FILES,
    FINAL_EDGES,
    PROFILE_EVENTS,
    top_n_sql,
    candidates_sql,
)

MERGE_FRIEND_FILE = f"""
WITH {EDGES}, {FILES},
merged AS (
    SELECT * FROM file_links WHERE user_id <> friend_id
    UNION SELECT * FROM edges ANTI JOIN (FROM friend_rows WHERE well_formed) USING (user_id))
SELECT user_id, friend_id,
       CASE WHEN e.user_id IS NULL THEN 'added' WHEN m.user_id IS NULL THEN 'removed'
            ELSE 'kept' END AS outcome
FROM edges e FULL JOIN merged m USING (user_id, friend_id)"""

UPSERT_PROFILE_FILE = f"""
WITH {FILES},
winners AS (
    SELECT user_id, gender, age, city, education FROM file_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)
SELECT *, if(user_id IN (SELECT user_id FROM profiles), 'updated', 'inserted') AS outcome
FROM (FROM winners EXCEPT FROM profiles)
UNION ALL SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM profiles)
UNION ALL SELECT *, 'unchanged' FROM profiles ANTI JOIN winners USING (user_id)"""

APPLY_FRIEND_EVENTS = f"WITH {FINAL_EDGES} SELECT * FROM final_edges"

REFRESH_RECOMMENDATIONS = f"""
WITH {FINAL_EDGES}
SELECT user_id, candidate_id,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            ELSE 'changed' END AS outcome,
       o.rank AS old_rank, o.mutual_count AS old_mutual_count,
       n.rank AS new_rank, n.mutual_count AS new_mutual_count
FROM {top_n_sql(candidates_sql("edges"), 10)} o
FULL JOIN {top_n_sql(candidates_sql("final_edges"), 10)} n USING (user_id, candidate_id)
WHERE o.rank IS DISTINCT FROM n.rank OR o.mutual_count IS DISTINCT FROM n.mutual_count"""

PROFILE_HISTORY = f"""
WITH {PROFILE_EVENTS},
states AS (
    SELECT user_id, event_time, if(kind = 'upsert', [gender, age, city, education], NULL) AS state
    FROM usable_profile_events
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY event_id DESC) = 1
    UNION ALL SELECT user_id, NULL, [gender, age, city, education] FROM profiles),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY user_id ORDER BY event_time NULLS FIRST))
SELECT user_id, (count(state) OVER in_time)::INT AS version_no,
       state[1] AS gender, state[2] AS age, state[3] AS city, state[4] AS education,
       event_time AS valid_from, lead(event_time) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time NULLS FIRST)
QUALIFY state IS NOT NULL"""

ERASE_CLOSED_ACCOUNTS = f"""
WITH {EDGES}, {PROFILE_EVENTS},
closed AS (SELECT user_id FROM last_profile_events WHERE kind = 'delete'),
kept AS (SELECT * FROM edges WHERE user_id NOT IN (FROM closed) AND friend_id NOT IN (FROM closed))
SELECT n.*, o.rank IS NULL AS is_refill
FROM {top_n_sql(candidates_sql("kept"), 10)} n
LEFT JOIN {top_n_sql(candidates_sql("edges"), 10)} o USING (user_id, candidate_id)"""
