"""DuckDB SQL fragments shared by the reference queries."""

EDGES = "edges AS (SELECT DISTINCT user_id, friend_id FROM friendships WHERE user_id <> friend_id)"

TWO_WAY = f"""{EDGES},
two_way AS (SELECT * FROM edges INTERSECT SELECT friend_id, user_id FROM edges)"""

NEIGHBOURS = f"""{EDGES},
neighbours AS (SELECT * FROM edges UNION SELECT friend_id, user_id FROM edges)"""

USABLE_EVENTS = """usable_events AS (
    SELECT DISTINCT * FROM friend_events
    WHERE user_id <> friend_id AND kind IN ('add', 'remove'))"""

FINAL_EDGES = f"""{EDGES}, {USABLE_EVENTS},
deciding AS (
    SELECT * FROM usable_events QUALIFY row_number() OVER (
        PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC) = 1),
final_edges AS (
    SELECT user_id, friend_id, event_time AS last_added_at
    FROM edges FULL JOIN deciding USING (user_id, friend_id)
    WHERE kind IS DISTINCT FROM 'remove')"""

PROFILE_EVENTS = """usable_profile_events AS (
    SELECT DISTINCT * FROM profile_events
    WHERE user_id IS NOT NULL AND kind IN ('upsert', 'delete')),
last_profile_events AS (
    SELECT * FROM usable_profile_events QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1)"""


def candidates_sql(links: str, known: str | None = None) -> str:
    """Build a subquery of two-hop candidate pairs, excluding self-pairs and existing links.

    Existing links are read from ``known``, which defaults to ``links``.
    """
    return f"""(
    SELECT a.user_id, b.friend_id AS candidate_id, count(DISTINCT a.friend_id) AS mutual_count,
           sum(a.friend_id) AS id_sum
    FROM {links} a JOIN {links} b ON a.friend_id = b.user_id
    WHERE a.user_id <> b.friend_id AND NOT EXISTS (
        SELECT 1 FROM {known or links} k WHERE k.user_id = a.user_id AND k.friend_id = b.friend_id)
    GROUP BY ALL)"""


def rank_sql(order_by: str) -> str:
    """Build an expression ranking each user's candidates by ``order_by``, then by ascending ID."""
    return f"(row_number() OVER (PARTITION BY user_id ORDER BY {order_by}, candidate_id))::INT"


def top_n_sql(pairs: str, n: int) -> str:
    """Build a subquery of each user's top ``n`` candidates by mutual friend count."""
    return f"""(
    FROM (SELECT user_id, candidate_id, mutual_count, {rank_sql("mutual_count DESC")} AS rank
          FROM {pairs})
    WHERE rank <= {n})"""


def join_profiles_sql(pairs: str, profiles: str = "profiles") -> str:
    """Build left joins from pairs (``p``) to user (``u``) and candidate (``c``) profiles."""
    return f"""{pairs} p
    LEFT JOIN {profiles} u ON u.user_id = p.user_id
    LEFT JOIN {profiles} c ON c.user_id = p.candidate_id"""


AGE_GAP = "abs(u.age::HUGEINT - c.age)"
GENDER_TERM = "if(u.gender = c.gender, 0.3e0, 0.1e0)"
LEGACY_GENDER_TERM = "if(u.age = c.gender, 0.3e0, 0.1e0)"
AGE_TERM = f"""CASE WHEN {AGE_GAP} < 5 THEN 0.4e0 WHEN {AGE_GAP} <= 10 THEN 0.2e0
    WHEN {AGE_GAP} > 10 THEN -0.2e0 ELSE 0e0 END"""
LEGACY_AGE_TERM = f"if({AGE_GAP} = 10, -0.2e0, {AGE_TERM})"
CITY_TERM = "if(u.city = c.city, 0.5e0, 0e0)"
EDUCATION_TERM = """CASE WHEN u.education = 1 AND c.education = 1 THEN 0.3e0
    WHEN u.education = 1 OR c.education = 1 THEN 0.1e0 ELSE 0e0 END"""
PROBABILITY = f"""round(least(1e0, greatest(0e0,
    {GENDER_TERM} + {AGE_TERM} + {CITY_TERM} + {EDUCATION_TERM})), 1)"""
LEGACY_PROBABILITY = f"""least(1e0, greatest(0e0,
    {LEGACY_GENDER_TERM} + {LEGACY_AGE_TERM} + {CITY_TERM} + {EDUCATION_TERM}))"""

_PADDING = "' ' || chr(9)"


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"


def _split_lines(lines_table: str) -> str:
    return f"""(
    SELECT *, {_parse_integer("head")} AS user_id,
           [{_parse_integer(f"trim(field, {_PADDING})")} FOR field IN string_split(tail, ',')] AS fields
    FROM (SELECT *, split_part(line_text, ' ', 1) AS head, line_text[length(head) + 2:] AS tail
          FROM {lines_table} WHERE trim(line_text, {_PADDING}) <> ''))"""


def parsed_friend_lines(lines_table: str) -> str:
    """Build SQL that parses non-blank lines into ``user_id``, ``friends`` and ``well_formed``."""
    return f"""(
    SELECT *, if(trim(tail, {_PADDING}) = '', [], fields) AS friends,
           user_id IS NOT NULL AND list_count(friends) = len(friends) AS well_formed
    FROM {_split_lines(lines_table)})"""


def parsed_profile_lines(lines_table: str) -> str:
    """Build SQL that parses non-blank lines into ``user_id``, attributes and ``well_formed``."""
    return f"""(
    SELECT *, fields[1] AS gender, fields[2] AS age, fields[3] AS city, fields[4] AS education,
           user_id IS NOT NULL AND list_count(fields[1:4]) = 4 AS well_formed
    FROM {_split_lines(lines_table)})"""


FILES = f"""friend_rows AS {parsed_friend_lines("friend_lines")},
profile_rows AS {parsed_profile_lines("profile_lines")},
file_links AS (SELECT user_id, unnest(friends) AS friend_id FROM friend_rows WHERE well_formed),
file_profiles AS (SELECT * FROM profile_rows WHERE well_formed)"""
