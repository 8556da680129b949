-- The groups of documents that share at least 80% of their word pairs, directly or through others.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest(words[2:]) AS next_word
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM words
    WHERE next_word IS NOT NULL OR place = 1
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
