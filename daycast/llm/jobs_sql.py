"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM words JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS position
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE found.kind = 'document' AND item.kind = 'item'
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
