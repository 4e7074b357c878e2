"""DuckDB SQL reference implementations used to test the corpus jobs."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, CASE WHEN len(w) = 0 THEN 0 ELSE greatest(len(w) - 4, 1) END + 1),
        lambda i: array_to_string(w[i:i + 4], ' '))) AS shingles
    FROM words
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
