-- Addresses that at least three users sent from on one day.
-- uses: confirmed_fraud
SELECT ip_address, transaction_date::DATE AS activity_date, count(DISTINCT user_id) AS user_count,
       count(*) AS transaction_count, count(is_fraud) AS confirmed_transactions
FROM wallet_transactions
JOIN wallets ON wallet_id = sender_wallet_id
LEFT JOIN confirmed_fraud USING (transaction_id)
WHERE ip_address IS NOT NULL AND transaction_date IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
HAVING user_count >= 3
