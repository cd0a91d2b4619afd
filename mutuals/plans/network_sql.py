"""DuckDB reference SQL for the non-iterative queries in ``network``."""

from mutuals.plans.shared_sql import NEIGHBOURS

CLUSTERING_COEFFICIENTS = f"""
WITH {NEIGHBOURS},
sizes AS (SELECT user_id, count(*) AS d FROM neighbours GROUP BY ALL),
uphill AS (
    SELECT n.* FROM neighbours n JOIN sizes a ON a.user_id = n.user_id
    JOIN sizes b ON b.user_id = n.friend_id WHERE (a.d, a.user_id) < (b.d, b.user_id)),
corners AS (
    SELECT unnest([a.user_id, b.user_id, b.friend_id]) AS corner
    FROM uphill a JOIN uphill b ON a.friend_id = b.user_id
    SEMI JOIN uphill c ON c.user_id = a.user_id AND c.friend_id = b.friend_id)
SELECT user_id, d AS neighbour_count, count(corner) AS triangle_count,
       d * (d - 1) // 2 - triangle_count AS open_pairs,
       if(d = 1, 0, triangle_count / (d * (d - 1) // 2)) AS clustering
FROM sizes LEFT JOIN corners ON corner = user_id GROUP BY user_id, d"""
