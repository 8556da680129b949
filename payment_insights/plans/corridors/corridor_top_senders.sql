-- The five largest senders of each corridor.
-- uses: cross_border_payments
SELECT sender_country, receiver_country,
       (row_number() OVER (corridor ORDER BY sum(amount) DESC, sender_user_id))::INT AS sender_rank,
       sender_user_id AS user_id, count(*) AS transaction_count, sum(amount) AS total_volume,
       total_volume / nullif(sum(sum(amount)) OVER corridor, 0) AS corridor_share
FROM cross_border_payments
WHERE amount IS NOT NULL
GROUP BY sender_country, receiver_country, sender_user_id
WINDOW corridor AS (PARTITION BY sender_country, receiver_country)
QUALIFY sender_rank <= 5
