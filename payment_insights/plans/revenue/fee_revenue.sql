-- Each sender's payments and fees.
-- uses: completed_payments
SELECT user_id, username, account_tier, registration_date, count(*) AS total_transactions,
       sum(amount) AS total_transaction_volume,
       total_transaction_volume * 0.015 AS transaction_fee_revenue,
       max(transaction_date) AS last_transaction_date
FROM completed_payments
GROUP BY 1, 2, 3, 4
