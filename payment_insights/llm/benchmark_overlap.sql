-- The words of each document that lie in ten consecutive words of a benchmark item, or in the
-- whole of a shorter item.
WITH texts AS (
    SELECT id, is_item,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT id, is_item, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM texts
), windows AS (
    SELECT id, is_item, n_words, length, place, string_agg(word, ' ') OVER onward AS passage
    FROM words, lengths
    WINDOW onward AS (
        PARTITION BY id, is_item, length ORDER BY place
        ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING
    )
    QUALIFY count(*) OVER onward = length
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.length)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE NOT doc.is_item AND item.is_item AND item.length = least(item.n_words, 10)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
