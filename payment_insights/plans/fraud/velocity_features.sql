-- Each payment with the count and sum of its wallet's last hour, and the wallet's mean.
-- uses: completed_payments
SELECT transaction_id, sender_wallet_id, amount, transaction_date, user_id,
       count(transaction_id) OVER recent AS transactions_last_hour,
       sum(amount) OVER recent AS amount_last_hour,
       coalesce(sum(amount) OVER wallet, 0) AS baseline_total,
       count(amount) OVER wallet AS baseline_amounts,
       baseline_total / nullif(baseline_amounts, 0) AS user_avg_transaction
FROM completed_payments
WINDOW wallet AS (PARTITION BY sender_wallet_id),
       recent AS (wallet ORDER BY epoch_us(transaction_date) RANGE 3600000000 PRECEDING)
