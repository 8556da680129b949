-- Each document's size and its source's target. Sources weigh 5, 2 and 1 in turn, and share 150% of
-- all words. Round after round, those above twice their size stop there and the rest share anew.
WITH RECURSIVE sizes AS MATERIALIZED (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           CASE row_number() OVER (ORDER BY source NULLS LAST) % 3
               WHEN 1 THEN 5 WHEN 2 THEN 2 ELSE 1
           END AS weight
    FROM sizes
    GROUP BY source
), shares AS (
    SELECT count(*) OVER () AS rounds_left, source, source_size, weight,
           1.5::DOUBLE * sum(source_size) OVER () * weight / sum(weight) OVER () AS target
    FROM sources
    UNION ALL
    SELECT rounds_left - 1, source, source_size, weight,
           CASE WHEN target >= 2 * source_size THEN 2 * source_size
                ELSE target + sum(greatest(target - 2 * source_size, 0)) OVER () * weight
                     / sum(weight) FILTER (target < 2 * source_size) OVER ()
           END
    FROM shares
    WHERE rounds_left > 0
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN shares ON shares.source IS NOT DISTINCT FROM sizes.source
WHERE rounds_left = 0
