"""Brute-force DuckDB SQL reference queries for some of the corpus jobs. The tests use them to compute expected results."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_TOKENS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (size, run))
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_TOKENS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, one) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY 1)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, stored, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS stored, payload_bytes >= 1000 AND page_id < stored AS is_revisit
    FROM pages
)
"""
