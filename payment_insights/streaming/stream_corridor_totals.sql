-- Corridor totals over the current versions in the feed.
-- uses: last_messages, wallet_homes
SELECT payer.country AS sender_country, payee.country AS receiver_country,
       count(*) AS transaction_count, sum(amount) AS total_volume,
       (total_volume * 0.03)::DECIMAL(38,2) AS fx_revenue
FROM last_messages
JOIN wallet_homes AS payer ON payer.wallet_id = sender_wallet_id
JOIN wallet_homes AS payee ON payee.wallet_id = receiver_wallet_id
WHERE transaction_status = 'Completed' AND payer.country <> payee.country
GROUP BY 1, 2
