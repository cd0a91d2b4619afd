"""DuckDB reference SQL for the queries in ``recommendations``."""

from mutuals.plans.shared_sql import (
    AGE_GAP,
    EDGES,
    PROBABILITY,
    TWO_WAY,
    top_n_sql,
    candidates_sql,
    rank_sql,
    join_profiles_sql,
)

_GRAPH = f"""{EDGES},
paths AS (
    SELECT a.user_id, a.friend_id AS via_id, b.friend_id AS candidate_id
    FROM edges a JOIN edges b ON a.friend_id = b.user_id),
listed AS (SELECT user_id, friend_id AS candidate_id FROM edges),
introductions AS (
    SELECT * FROM paths ANTI JOIN listed USING (user_id, candidate_id)
    WHERE user_id <> candidate_id),
candidates AS {candidates_sql("edges")},
friend_counts AS (SELECT user_id, count(*) AS friend_count FROM edges GROUP BY ALL),
follower_counts AS (SELECT candidate_id, count(*) AS follower_count FROM listed GROUP BY ALL)"""

TWO_HOP_PATHS = f"WITH {_GRAPH} SELECT * FROM paths"

INTRODUCTION_PATHS = f"WITH {_GRAPH} SELECT * FROM introductions"

RECOMMEND_TOP_N = f"WITH {_GRAPH} SELECT * FROM {top_n_sql('candidates', 3)}"

RECOMMEND_TOP_N_AS_CODED = f"""
SELECT user_id, candidate_id, mutual_count, id_sum::DECIMAL(38, 0) AS mutual_id_sum,
       {rank_sql("id_sum DESC")} AS rank
FROM {candidates_sql("friendships")} QUALIFY rank <= 3"""

RECOMMEND_ALL = f"""
WITH {_GRAPH}
SELECT user_id, candidate_id, mutual_count, {rank_sql("mutual_count DESC")} AS rank
FROM candidates"""

RECOMMEND_THEN_SCORE = f"""
WITH {_GRAPH}
SELECT p.*, u.gender AS user_gender, u.age AS user_age, u.city AS user_city,
       u.education AS user_education, c.gender AS candidate_gender, c.age AS candidate_age,
       c.city AS candidate_city, c.education AS candidate_education, {PROBABILITY} AS probability
FROM {join_profiles_sql(top_n_sql("candidates", 10))}"""

RECOMMEND_BY_PROBABILITY = f"""
WITH {_GRAPH},
scored AS (
    SELECT p.user_id, candidate_id, mutual_count, {PROBABILITY} AS probability
    FROM {join_profiles_sql("candidates")})
SELECT *, {rank_sql("probability DESC, mutual_count DESC")} AS rank FROM scored QUALIFY rank <= 10"""

RECOMMEND_EXPLAINED = f"""
WITH {_GRAPH},
explained AS (
    SELECT user_id, candidate_id, mutual_count, rank, list(via_id ORDER BY via_id) AS mutual_friends
    FROM {top_n_sql("candidates", 3)} JOIN paths USING (user_id, candidate_id) GROUP BY ALL)
SELECT p.*, (u.gender = c.gender) IS TRUE AS same_gender, (u.city = c.city) IS TRUE AS same_city,
       ({AGE_GAP} < 5) IS TRUE AS close_in_age,
       (u.education = 1 AND c.education = 1) IS TRUE AS both_educated
FROM {join_profiles_sql("explained")}"""

RECOMMEND_TWO_WAY = f"""
WITH {TWO_WAY} SELECT * FROM {top_n_sql(candidates_sql("two_way", known="edges"), 10)}"""

RECOMMEND_ADAMIC_ADAR = f"""
WITH {_GRAPH},
weighted AS (
    SELECT i.user_id, candidate_id, count(*) AS mutual_count,
           sum(round(1 / ln(1 + friend_count), 6)::DECIMAL(18, 6))::DOUBLE AS strength
    FROM introductions i JOIN friend_counts f ON f.user_id = i.via_id GROUP BY ALL)
SELECT *, {rank_sql("strength DESC")} AS rank FROM weighted QUALIFY rank <= 10"""

RECOMMEND_JACCARD = f"""
WITH {_GRAPH}
SELECT user_id, candidate_id, mutual_count,
       mutual_count / (friend_count + follower_count - mutual_count) AS overlap,
       {rank_sql("overlap DESC, mutual_count DESC")} AS rank
FROM candidates JOIN friend_counts USING (user_id) JOIN follower_counts USING (candidate_id)
QUALIFY rank <= 10"""

RECOMMEND_SAME_CITY = f"""
WITH {_GRAPH},
local AS (
    SELECT p.user_id, candidate_id, u.city, mutual_count
    FROM {join_profiles_sql("candidates")} WHERE u.city = c.city)
SELECT *, {rank_sql("mutual_count DESC")} AS rank FROM local QUALIFY rank <= 10"""

RECOMMEND_WITHOUT_REJECTED = f"""
WITH {_GRAPH},
rejected AS (
    SELECT user_id, candidate_id FROM shown_pairs WHERE NOT accepted
    UNION SELECT user_id, friend_id FROM friend_events WHERE kind = 'remove'
    UNION SELECT friend_id, user_id FROM friend_events WHERE kind = 'remove'),
welcome AS (SELECT * FROM candidates ANTI JOIN rejected USING (user_id, candidate_id))
SELECT * FROM {top_n_sql("welcome", 10)}"""

RECOMMEND_FOLLOW_BACK = f"""
WITH {_GRAPH},
unreturned AS (SELECT friend_id AS user_id, user_id AS candidate_id FROM edges EXCEPT FROM listed),
counted AS (
    SELECT user_id, candidate_id, count(via_id) AS mutual_count
    FROM unreturned LEFT JOIN paths USING (user_id, candidate_id) GROUP BY ALL)
SELECT * FROM {top_n_sql("counted", 10)}"""

RECOMMEND_COLD_START = f"""
WITH {_GRAPH},
cold AS (SELECT * FROM profiles ANTI JOIN candidates USING (user_id)),
followed AS (SELECT f.*, city FROM follower_counts f LEFT JOIN profiles ON user_id = candidate_id),
pools AS (
    SELECT user_id, candidate_id, follower_count
    FROM cold JOIN followed ON cold.city IS NULL OR cold.city = followed.city
    WHERE user_id <> candidate_id)
SELECT *, {rank_sql("follower_count DESC")} AS rank
FROM pools ANTI JOIN listed USING (user_id, candidate_id) QUALIFY rank <= 10"""

RECOMMEND_THREE_HOP_FILL = f"""
WITH {_GRAPH},
short AS (SELECT user_id FROM candidates GROUP BY ALL HAVING count(*) < 10),
walks AS (
    SELECT user_id, candidate_id, 1 AS hops FROM listed
    UNION ALL SELECT user_id, candidate_id, 2 FROM paths
    UNION ALL SELECT p.user_id, friend_id, 3
    FROM (FROM paths SEMI JOIN short USING (user_id)) p JOIN edges e ON e.user_id = p.candidate_id),
shortest AS (
    SELECT user_id, candidate_id, hops, count(*) AS path_count
    FROM walks SEMI JOIN short USING (user_id) GROUP BY user_id, candidate_id, hops
    QUALIFY hops = min(hops) OVER (PARTITION BY user_id, candidate_id))
SELECT *, {rank_sql("hops, path_count DESC")} AS rank
FROM shortest WHERE hops > 1 AND user_id <> candidate_id QUALIFY rank <= 10"""

RECIPROCAL_SUGGESTIONS = f"""
WITH {_GRAPH}, best AS {top_n_sql("candidates", 10)}
SELECT a.user_id AS user_a, b.user_id AS user_b,
       a.rank AS rank_for_a, a.mutual_count AS mutual_count_for_a,
       b.rank AS rank_for_b, b.mutual_count AS mutual_count_for_b
FROM best a JOIN best b ON a.candidate_id = b.user_id AND b.candidate_id = a.user_id
WHERE a.user_id < b.user_id"""

PAIR_MUTUAL_COUNTS = f"""
WITH {_GRAPH},
pairs AS (
    SELECT DISTINCT user_id, candidate_id FROM shown_pairs
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL),
counted AS (
    SELECT user_id, candidate_id, count(via_id) AS mutual_count
    FROM pairs LEFT JOIN paths USING (user_id, candidate_id) GROUP BY ALL)
SELECT p.*, CASE WHEN p.user_id = p.candidate_id THEN 'self'
                 WHEN e.user_id IS NOT NULL THEN 'friend'
                 WHEN mutual_count > 0 THEN 'candidate' ELSE 'stranger' END AS relation
FROM counted p LEFT JOIN edges e ON e.user_id = p.user_id AND e.friend_id = p.candidate_id"""
