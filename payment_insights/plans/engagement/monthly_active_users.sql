-- Users per month.
-- uses: wallet_payments
SELECT activity_month, count(DISTINCT user_id) AS mau FROM wallet_payments GROUP BY ALL
