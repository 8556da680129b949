-- Users, transactions and volume per day.
-- uses: wallet_payments
SELECT activity_date, count(DISTINCT user_id) AS dau, count(*) AS total_transactions,
       sum(amount) AS total_volume
FROM wallet_payments
GROUP BY ALL
