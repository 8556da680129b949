-- The counts that the quality rules go by, and whether a document fails the fixed rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)),
               lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), windows AS (
    SELECT number, generate_subscripts(words, 1) AS place,
           unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS passage
    FROM texts
), repeated AS (
    SELECT number, place FROM windows WHERE passage IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY number, passage) > 1
), covered AS (
    SELECT number, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(3) AS steps (step)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (number)
