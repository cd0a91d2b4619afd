"""Naive reference implementations of the corpus queries in DuckDB SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM texts
), runs AS MATERIALIZED (
    SELECT kind, id, row, n, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT kind, id, row, len(words) AS n, unnest(words) AS word,
              generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT DISTINCT id AS item_id, run, len(run) AS width
    FROM runs WHERE kind = 'item' AND len(run) = least(n, 10)
), covered AS (
    SELECT row, item_id, unnest(range(place, place + widths.width)) AS word
    FROM runs, (SELECT DISTINCT width FROM windows) widths
    JOIN windows ON windows.width = widths.width
    WHERE kind = 'document' AND windows.run = runs.run[:widths.width]
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM covered GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.row IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.row = split.row WHERE kind = 'document'
"""

ARCHIVED_PAGES = """
WITH ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS sha1,
        rank() OVER copies = 1 AS is_response, first(page_id) OVER copies AS original
    FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(sha1, 1 + 10 * (digit // 8), 10))::BIGINT
                >> (35 - 5 * (digit % 8))) % 32]
        FOR digit IN range(32)], '') AS payload_digest,
    IF(is_response, 'response', 'revisit') AS record_type,
    IF(is_response, NULL, original) AS refers_to
FROM ranked
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id, row_number() OVER () AS row,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT row, len(words) AS n, unnest(words) AS word,
              generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS MATERIALIZED (
    SELECT row, count(*) AS size FROM shingles GROUP BY row
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row AS one, b.row AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row <> b.row GROUP BY ALL)
    JOIN sizes a ON a.row = one JOIN sizes b ON b.row = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(row, doc_id) AS (
    SELECT row, doc_id FROM split
    UNION SELECT other, doc_id FROM reached JOIN links ON one = row
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM split
JOIN (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row) USING (row)
LEFT JOIN sizes USING (row)
LEFT JOIN (SELECT one AS row, count(*) AS n_links FROM links GROUP BY one) USING (row)
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS row,
        [TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.row, q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""
