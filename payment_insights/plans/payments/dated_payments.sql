-- The completed payments that have a time, numbered in each user's order.
-- uses: completed_payments
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_date, transaction_id) AS nth
FROM completed_payments
WHERE transaction_date IS NOT NULL
