"""DuckDB reference SQL for the queries in ``calculations``."""

from mutuals.plans.shared_sql import (
    LEGACY_PROBABILITY,
    PROBABILITY,
    parsed_friend_lines,
    parsed_profile_lines,
)

_RESULTS_CTES = f"""
requests AS (
    SELECT *, use_secondary_file AND secondary_file_name IS NOT NULL AS scored FROM calc_requests),
uploads AS (SELECT * FROM upload_lines JOIN requests USING (calculate_id)),
base AS {parsed_friend_lines("(FROM uploads WHERE file_role = 'base')")},
secondary AS {parsed_profile_lines("(FROM uploads WHERE file_role = 'secondary' AND scored)")},
failures AS (
    SELECT calculate_id, file_role AS bad_file, line_no AS bad_line_no
    FROM (FROM base UNION ALL BY NAME FROM secondary) WHERE NOT well_formed
    QUALIFY row_number() OVER (PARTITION BY calculate_id ORDER BY file_role, line_no) = 1),
links AS (
    SELECT DISTINCT calculate_id, user_id, unnest(friends) AS friend_id
    FROM base ANTI JOIN failures USING (calculate_id)),
ranked AS (
    SELECT a.calculate_id, a.user_id, b.friend_id AS candidate_id, row_number() OVER (
        PARTITION BY a.calculate_id, a.user_id ORDER BY count(*) DESC, b.friend_id) AS rank
    FROM links a JOIN links b ON a.calculate_id = b.calculate_id AND a.friend_id = b.user_id
    ANTI JOIN links k
        ON k.calculate_id = a.calculate_id AND k.user_id = a.user_id AND k.friend_id = b.friend_id
    WHERE a.user_id <> b.friend_id GROUP BY a.calculate_id, a.user_id, b.friend_id),
results AS (
    SELECT p.calculate_id, p.user_id, candidate_id, rank::INT AS rank,
           if(r.scored, {PROBABILITY}, NULL) AS probability
    FROM ranked p JOIN requests r ON r.calculate_id = p.calculate_id
    LEFT JOIN secondary u ON u.calculate_id = p.calculate_id AND u.user_id = p.user_id
    LEFT JOIN secondary c ON c.calculate_id = p.calculate_id AND c.user_id = p.candidate_id
    WHERE r.top_n IS NULL OR rank <= r.top_n)"""

CALCULATION_BATCH_RESULTS = f"WITH {_RESULTS_CTES} SELECT * FROM results"

CALCULATION_BATCH_RESUME = f"""
WITH {_RESULTS_CTES}
SELECT calculate_id, scored, if(bad_file IS NULL, 'completed', 'failed') AS status, bad_file,
       bad_line_no, if(bad_file IS NULL, count(user_id), NULL) AS line_count
FROM requests LEFT JOIN failures USING (calculate_id) LEFT JOIN results USING (calculate_id)
GROUP BY calculate_id, scored, bad_file, bad_line_no"""

STREAM_CALCULATION_REQUESTS = f"""
WITH {_RESULTS_CTES}
SELECT calculate_id,
       concat(user_id, ' ', candidate_id, printf(', %.1f', probability)) AS result_line
FROM results"""

FETCH_CALCULATION_RESULTS = f"""
WITH {_RESULTS_CTES}
SELECT calculate_id,
       CASE WHEN scored IS NULL THEN 'not_found' WHEN bad_file IS NULL THEN 'completed'
            ELSE 'failed' END AS status,
       user_id || concat(' ', candidate_id, printf(', %.1f', probability)) AS result_line
FROM (SELECT calculate_id FROM calc_requests UNION SELECT calculate_id FROM upload_lines)
LEFT JOIN requests USING (calculate_id) LEFT JOIN failures USING (calculate_id)
LEFT JOIN results USING (calculate_id)"""

CALCULATION_FOLDER_JOB_AS_CODED = f"""
WITH {_RESULTS_CTES},
entries AS (
    SELECT calculate_id, user_id, unnest(friends) AS friend_id
    FROM base ANTI JOIN failures USING (calculate_id)),
by_id_sum AS (
    SELECT a.calculate_id, a.user_id, b.friend_id AS candidate_id, row_number() OVER (
        PARTITION BY a.calculate_id, a.user_id ORDER BY sum(a.friend_id) DESC, b.friend_id) AS rank
    FROM entries a JOIN entries b ON a.calculate_id = b.calculate_id AND a.friend_id = b.user_id
    ANTI JOIN links k
        ON k.calculate_id = a.calculate_id AND k.user_id = a.user_id AND k.friend_id = b.friend_id
    WHERE a.user_id <> b.friend_id GROUP BY a.calculate_id, a.user_id, b.friend_id)
SELECT p.calculate_id,
       concat(p.user_id, ' ', candidate_id, if(r.scored, ', ' || {LEGACY_PROBABILITY}, ''))
           AS result_line
FROM by_id_sum p JOIN requests r ON r.calculate_id = p.calculate_id
LEFT JOIN secondary u ON u.calculate_id = p.calculate_id AND u.user_id = p.user_id
LEFT JOIN secondary c ON c.calculate_id = p.calculate_id AND c.user_id = p.candidate_id
WHERE r.top_n IS NULL OR rank <= r.top_n"""

INGEST_UPLOAD_FOLDER = f"""
WITH {_RESULTS_CTES},
files AS (
    SELECT calculate_id, 'base' AS file_role, base_file_name AS file_name FROM requests
    UNION ALL SELECT calculate_id, 'secondary', secondary_file_name FROM requests WHERE scored),
forms AS (
    SELECT calculate_id, file_role, line_no, well_formed
    FROM (FROM base UNION ALL BY NAME FROM secondary))
SELECT calculate_id, file_role, file_name,
       count(line_text) OVER (PARTITION BY calculate_id, file_role ORDER BY l.line_no) AS line_no,
       line_text,
       CASE WHEN line_text IS NULL THEN 'empty_file' WHEN well_formed THEN 'well_formed'
            WHEN forms.line_no IS NULL THEN 'blank' ELSE 'malformed' END AS line_form
FROM files LEFT JOIN upload_lines l USING (calculate_id, file_role)
LEFT JOIN forms USING (calculate_id, file_role, line_no)"""
