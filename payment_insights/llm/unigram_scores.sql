-- Each document's log10 probability under add-one word counts of the training documents. Those are
-- held out whose id, as text, has a CRC-32 of 2 modulo 7. A line feed stands for the end of a text.
WITH checksums AS (
    SELECT doc_id, text,
           xor(4294967295, list_reduce(
               [4294967295] || flatten(list_transform(
                   string_split(doc_id::VARCHAR, ''),
                   lambda digit: [ascii(digit), 0, 0, 0, 0, 0, 0, 0]
               )),
               -- One bit a step, with the reversed polynomial 0xEDB88320.
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
           )) AS checksum
    FROM documents
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, checksum % 7 = 2 AS held_out,
           translate(
               coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS text
    FROM checksums
), tokens AS (
    SELECT number, doc_id, held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [chr(10)]) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS train_types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + train_types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
