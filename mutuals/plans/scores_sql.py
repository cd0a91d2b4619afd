"""DuckDB reference SQL for the queries in ``scores``."""

from mutuals.plans import shared_sql as shared

_SHOWINGS_WITH_PROFILES = f"""
p.*, u.gender AS user_gender, u.age AS user_age, u.city AS user_city, u.education AS user_education,
c.gender AS candidate_gender, c.age AS candidate_age, c.city AS candidate_city,
c.education AS candidate_education, {{probability}} AS probability
FROM {shared.join_profiles_sql("shown_pairs")}"""

SCORE_PAIRS = "SELECT" + _SHOWINGS_WITH_PROFILES.format(probability=shared.PROBABILITY)

SCORE_PAIRS_AS_CODED = "SELECT" + _SHOWINGS_WITH_PROFILES.format(
    probability=shared.LEGACY_PROBABILITY
)

SCORE_TERMS_BOTH_READINGS = f"""
WITH pairs AS (
    SELECT DISTINCT user_id, candidate_id FROM shown_pairs
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL)
SELECT p.*,
       {shared.GENDER_TERM} AS gender_term, {shared.LEGACY_GENDER_TERM} AS gender_term_as_coded,
       {shared.AGE_TERM} AS age_term, {shared.LEGACY_AGE_TERM} AS age_term_as_coded,
       {shared.CITY_TERM} AS city_term, {shared.EDUCATION_TERM} AS education_term,
       {shared.PROBABILITY} AS probability, {shared.LEGACY_PROBABILITY} AS probability_as_coded
FROM {shared.join_profiles_sql("pairs")}"""

SCORE_PAIRS_AS_OF = f"""
WITH {shared.PROFILE_EVENTS},
showings AS (SELECT DISTINCT showing_id, user_id, candidate_id, shown_at FROM shown_pairs),
sides AS (SELECT showing_id, shown_at, unnest([user_id, candidate_id]) AS user_id FROM showings),
versions AS (FROM usable_profile_events UNION ALL BY NAME SELECT *, 'upsert' AS kind FROM profiles),
standing AS (
    SELECT * FROM sides JOIN versions USING (user_id)
    WHERE event_time IS NULL OR event_time <= shown_at
    QUALIFY kind = 'upsert' AND 1 = row_number() OVER (
        PARTITION BY showing_id, user_id ORDER BY event_time DESC NULLS LAST, event_id DESC))
SELECT p.showing_id, p.user_id, p.candidate_id, {shared.PROBABILITY} AS probability
FROM showings p
LEFT JOIN standing u ON u.showing_id = p.showing_id AND u.user_id = p.user_id
LEFT JOIN standing c ON c.showing_id = p.showing_id AND c.user_id = p.candidate_id"""
