"""DuckDB reference SQL for the queries in ``files``."""

from mutuals.plans.shared_sql import (
    EDGES,
    FILES,
    LEGACY_PROBABILITY,
    PROBABILITY,
    candidates_sql,
    rank_sql,
    join_profiles_sql,
)

_RANKED_CTES = f"""{FILES},
ranked AS (
    SELECT user_id, candidate_id, user_id || ' ' || candidate_id AS pair_text,
           {rank_sql("mutual_count DESC")} AS by_count, {rank_sql("id_sum DESC")} AS by_id_sum
    FROM {candidates_sql("file_links")})"""

RECOMMEND_FILE_JOB = f"""
WITH {_RANKED_CTES}
SELECT user_id, candidate_id, pair_text AS result_line FROM ranked WHERE by_count = 1"""

RECOMMEND_FILE_JOB_AS_CODED = f"""
WITH {_RANKED_CTES}
SELECT user_id, candidate_id, pair_text AS result_line FROM ranked WHERE by_id_sum <= 10"""

SCORED_FILE_JOB = f"""
WITH {_RANKED_CTES}
SELECT p.user_id, candidate_id, {PROBABILITY} AS probability,
       pair_text || ', ' || printf('%.1f', probability) AS result_line
FROM {join_profiles_sql("ranked", "file_profiles")} WHERE by_count <= 10"""

SCORED_FILE_JOB_AS_CODED = f"""
WITH {_RANKED_CTES}
SELECT p.user_id, candidate_id, {LEGACY_PROBABILITY} AS probability,
       pair_text || ', ' || probability AS result_line
FROM {join_profiles_sql("ranked", "file_profiles")} WHERE by_id_sum = 1"""

INGEST_FRIEND_FILE = f"""
WITH {FILES}
SELECT user_id, friends, len(friends)::INT AS friend_count FROM friend_rows WHERE well_formed"""

FRIEND_FILE_LINKS = f"WITH {FILES} SELECT * FROM file_links"

INGEST_PROFILE_FILE = f"""
WITH {FILES} SELECT user_id, gender, age, city, education FROM file_profiles"""

VALIDATE_INPUT_FILES = f"""
WITH {FILES},
lines AS (
    SELECT 'friends' AS file_name, * FROM friend_rows
    UNION ALL BY NAME SELECT 'profiles' AS file_name, * FROM profile_rows),
checked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, user_id ORDER BY line_no) > 1 AS repeated,
           user_id IN (SELECT user_id FROM file_profiles) AS has_profile
    FROM lines WHERE well_formed),
findings AS (
    SELECT file_name, line_no, unnest([
        if(repeated, 'repeated_user', NULL),
        if(len(friends) = 0, 'no_friends', NULL),
        if(list_contains(friends, user_id), 'self_link', NULL),
        if(list_unique(friends) < len(friends), 'repeated_friend', NULL),
        if(has_profile, NULL, 'no_profile')]) AS finding, line_text
    FROM checked
    UNION ALL SELECT file_name, line_no, 'malformed', line_text FROM lines WHERE NOT well_formed)
SELECT * FROM findings WHERE finding IS NOT NULL"""

EXPORT_INPUT_FILES = f"""
WITH {EDGES},
lines AS (
    SELECT 'friends' AS file_name, user_id,
           user_id || ' ' || string_agg(friend_id, ', ' ORDER BY friend_id) AS line_text
    FROM edges GROUP BY user_id
    UNION ALL
    SELECT 'profiles', user_id,
           user_id || ' ' || gender || ', ' || age || ', ' || city || ', ' || education
    FROM profiles)
SELECT * FROM lines WHERE line_text IS NOT NULL"""
