"""DuckDB reference SQL for the exact (non-approximate) queries in ``reports``."""

from mutuals.plans.shared_sql import (
    EDGES,
    PROBABILITY,
    TWO_WAY,
    USABLE_EVENTS,
    top_n_sql,
    candidates_sql,
    rank_sql,
    join_profiles_sql,
)

_PEOPLE_CTE = "people AS (SELECT user_id FROM edges UNION SELECT friend_id FROM edges)"
_BOTH_RANKS_CTE = f"""ranked AS (
    SELECT user_id, candidate_id, {rank_sql("mutual_count DESC")} AS documented,
           {rank_sql("id_sum DESC")} AS as_coded
    FROM {candidates_sql("friendships")})"""
_NEW_PAIRS_CTES = f"""{EDGES},
new_pairs AS (
    SELECT user_id, friend_id AS candidate_id FROM friend_events
    WHERE kind = 'add' AND user_id <> friend_id EXCEPT FROM edges)"""

GRAPH_QUALITY_REPORT = f"""
WITH {TWO_WAY}, {_PEOPLE_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL OR friend_id IS NULL) AS null_rows,
       count(*) FILTER (user_id = friend_id) AS self_link_rows,
       (SELECT count(*) FROM edges) AS edge_count,
       count(*) FILTER (user_id <> friend_id) - (SELECT count(*) FROM edges) AS repeated_rows,
       (SELECT count(*) FROM (FROM edges EXCEPT FROM two_way)) AS one_way_edges,
       (SELECT count(*) FROM people) AS people,
       (SELECT count(*) FROM people ANTI JOIN edges USING (user_id)) AS people_without_list,
       (SELECT count(*) FROM people ANTI JOIN profiles USING (user_id)) AS people_without_profile,
       (SELECT count(*) FROM profiles ANTI JOIN people USING (user_id)) AS profiles_without_edges
FROM friendships"""

USER_DEGREES_AND_PATH_LOAD = f"""
WITH {TWO_WAY}, {_PEOPLE_CTE},
paths AS (
    SELECT a.user_id, a.friend_id AS via_id FROM edges a JOIN edges b ON a.friend_id = b.user_id),
counted AS (
    SELECT user_id,
           (SELECT count(*) FROM edges WHERE user_id = p.user_id) AS friend_count,
           (SELECT count(*) FROM edges WHERE friend_id = p.user_id) AS follower_count,
           (SELECT count(*) FROM two_way WHERE user_id = p.user_id) AS two_way_count,
           (SELECT count(*) FROM paths WHERE via_id = p.user_id) AS paths_through,
           (SELECT count(*) FROM paths WHERE user_id = p.user_id) AS paths_from
    FROM people p)
SELECT *, paths_through / greatest(sum(paths_through) OVER (), 1) AS path_share FROM counted"""

RULE_HOMOPHILY = f"""
WITH {EDGES},
rules AS (SELECT unnest(['gender', 'age', 'city', 'education']) AS rule_name),
known AS (UNPIVOT profiles ON gender, age, city, education INTO NAME rule_name VALUE value),
histogram AS (SELECT rule_name, value, count(*) AS people FROM known GROUP BY ALL),
couples AS (
    SELECT rule_name, a.value AS x, b.value AS y, 0 AS linked,
           a.people * (b.people - (a.value = b.value)::INT) AS possible
    FROM histogram a JOIN histogram b USING (rule_name)
    UNION ALL
    SELECT unnest(['gender', 'age', 'city', 'education']),
           unnest([u.gender, u.age, u.city, u.education]),
           unnest([c.gender, c.age, c.city, c.education]), 1, 0
    FROM {join_profiles_sql("(SELECT user_id, friend_id AS candidate_id FROM edges)")}),
compared AS (
    SELECT *, CASE rule_name WHEN 'age' THEN abs(x::HUGEINT - y) < 5
                             WHEN 'education' THEN x = 1 AND y = 1 ELSE x = y END AS met
    FROM couples WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT rule_name, count(*) FILTER (linked = 1) AS known_edges,
       count(*) FILTER (linked = 1 AND met) AS matching_edges,
       matching_edges / nullif(known_edges, 0) AS edge_share,
       sum(possible * met::INT) / nullif(sum(possible), 0) AS random_share,
       edge_share / nullif(random_share, 0) AS lift
FROM rules LEFT JOIN compared USING (rule_name) GROUP BY rule_name"""

RECOMMENDATION_COVERAGE = f"""
WITH {EDGES},
sizes AS (SELECT user_id, count(*) AS size FROM {top_n_sql(candidates_sql("edges"), 10)} GROUP BY ALL),
labelled AS (
    SELECT coalesce(city::VARCHAR, 'unknown') AS place, coalesce(size, 0) AS size,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25'
                WHEN age < 40 THEN '25_to_39' WHEN age < 60 THEN '40_to_59'
                ELSE '60_plus' END AS band
    FROM profiles LEFT JOIN sizes USING (user_id))
SELECT coalesce(place, 'all') AS city_label, coalesce(band, 'all') AS age_band,
       count(*) AS user_count, count(*) FILTER (size = 0) AS users_with_none,
       count(*) FILTER (size = 10) AS users_with_full_list, avg(size) AS mean_list_size
FROM labelled GROUP BY CUBE (place, band) HAVING user_count > 0"""

CANDIDATE_EXPOSURE = f"""
WITH {EDGES},
tallies AS (
    SELECT candidate_id, count(*) AS times_suggested, count(*) FILTER (rank = 1) AS times_first
    FROM {top_n_sql(candidates_sql("edges"), 10)} GROUP BY ALL)
SELECT *, row_number() OVER in_order AS exposure_rank,
       sum(times_suggested) OVER in_order / sum(times_suggested) OVER () AS cumulative_share
FROM tallies WINDOW in_order AS (ORDER BY times_suggested DESC, candidate_id)"""

RANKING_READINGS_DIFF = f"""
WITH {_BOTH_RANKS_CTE},
lists AS (
    SELECT user_id, count(*) AS candidate_count,
           list(candidate_id ORDER BY documented)[1:10] AS by_count,
           list(candidate_id ORDER BY as_coded)[1:10] AS by_id_sum
    FROM ranked GROUP BY user_id)
SELECT user_id, candidate_count, by_count[1] AS best_documented, by_id_sum[1] AS best_as_coded,
       len(list_intersect(by_count, by_id_sum))::INT AS shared_top10,
       by_count = by_id_sum AS same_top10
FROM lists"""

BACKTEST_RECOMMENDATIONS = f"""
WITH {_NEW_PAIRS_CTES}, {_BOTH_RANKS_CTE},
marked AS (
    SELECT r.*, n.user_id AS hit FROM ranked r LEFT JOIN new_pairs n USING (user_id, candidate_id)),
by_reading AS (UNPIVOT marked ON documented, as_coded INTO NAME reading VALUE rank),
cells AS (
    SELECT unnest(['documented', 'as_coded']) AS reading, range::INT AS top_n FROM range(1, 11))
SELECT c.reading, top_n, count(rank) AS suggestions, count(hit) AS hits,
       hits / nullif(suggestions, 0) AS hit_precision,
       hits / nullif((SELECT count(*) FROM new_pairs), 0) AS hit_recall
FROM cells c LEFT JOIN by_reading r ON r.reading = c.reading AND rank <= top_n
GROUP BY c.reading, top_n"""

CLOSURE_RATE_BY_MUTUAL_COUNT = f"""
WITH {_NEW_PAIRS_CTES}
SELECT mutual_count, count(*) AS candidate_pairs, count(n.user_id) AS added_pairs,
       added_pairs / candidate_pairs AS closure_rate
FROM {candidates_sql("edges")} LEFT JOIN new_pairs n USING (user_id, candidate_id)
GROUP BY mutual_count"""

PROBABILITY_CALIBRATION = f"""
WITH reactions AS (
    SELECT DISTINCT * FROM shown_pairs
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL AND accepted IS NOT NULL),
scored AS (
    SELECT round({PROBABILITY} * 10)::INT AS score, accepted FROM {join_profiles_sql("reactions")}),
by_score AS (
    SELECT score AS score_tenths, count(*) AS showings, count(*) FILTER (accepted) AS accepted_count
    FROM scored GROUP BY ALL)
SELECT *, accepted_count / showings AS acceptance_rate,
       (SELECT avg((score >= score_tenths)::INT) FROM scored WHERE accepted) AS true_positive_rate,
       (SELECT avg((score >= score_tenths)::INT) FROM scored WHERE NOT accepted) false_positive_rate
FROM by_score"""

DAILY_GRAPH_GROWTH = f"""
WITH {EDGES}, {USABLE_EVENTS},
applied AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, kind = 'add' AS after,
           coalesce(lag(kind = 'add') OVER (
               PARTITION BY user_id, friend_id ORDER BY event_time, event_id),
               e.user_id IS NOT NULL) AS before
    FROM usable_events LEFT JOIN edges e USING (user_id, friend_id)),
days AS (
    SELECT event_date, count(*) FILTER (after AND NOT before) AS gained,
           count(*) FILTER (before AND NOT after) AS lost,
           count(*) FILTER (before = after) AS no_effect
    FROM applied GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM edges) + sum(gained - lost) OVER (ORDER BY event_date))::BIGINT
    AS edges_at_end
FROM days"""

AUDIT_SHOWN_SUGGESTIONS = f"""
WITH {EDGES}, {USABLE_EVENTS},
periods AS (
    SELECT user_id, friend_id, kind, event_time AS since, lead(event_time, 1, 'infinity') OVER (
        PARTITION BY user_id, friend_id ORDER BY event_time, event_id) AS until
    FROM (SELECT user_id, friend_id, kind, event_time, event_id FROM usable_events
          UNION ALL SELECT *, 'add', '-infinity'::TIMESTAMP, NULL FROM edges)
    QUALIFY kind = 'add'),
shown AS (
    SELECT DISTINCT showing_id, user_id, candidate_id, shown_at FROM shown_pairs
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL),
friends_then AS (
    SELECT s.*, p.friend_id FROM shown s JOIN periods p
    ON p.user_id = s.user_id AND since <= shown_at AND shown_at < until),
mutual AS (
    SELECT showing_id, count(*) AS mutual_count FROM friends_then f JOIN periods p
    ON p.user_id = f.friend_id AND p.friend_id = f.candidate_id
    WHERE since <= shown_at AND shown_at < until GROUP BY ALL),
closed AS (
    SELECT showing_id FROM shown JOIN profile_events e ON e.user_id = candidate_id
    WHERE event_time <= shown_at AND kind IN ('upsert', 'delete')
    GROUP BY showing_id HAVING last(kind ORDER BY event_time, event_id) = 'delete')
SELECT s.*, coalesce(mutual_count, 0) AS mutual_count,
       CASE WHEN user_id = candidate_id THEN 'self'
            WHEN showing_id IN (FROM closed) THEN 'closed'
            WHEN showing_id IN (SELECT showing_id FROM friends_then WHERE friend_id = candidate_id)
                THEN 'already_friend'
            WHEN EXISTS (FROM shown_pairs d WHERE d.user_id = s.user_id AND NOT d.accepted
                         AND d.candidate_id = s.candidate_id AND d.shown_at < s.shown_at)
                THEN 'dismissed_before'
            WHEN mutual_count IS NULL THEN 'no_mutual_friend' ELSE 'fit' END AS verdict
FROM shown s LEFT JOIN mutual USING (showing_id)"""
