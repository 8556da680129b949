-- Runs of a wallet's count and volume alerts with no gap above an hour.
-- uses: velocity_features
WITH alerted AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY sender_wallet_id ORDER BY transaction_date)
                  + INTERVAL 1 HOUR >= transaction_date AS goes_on
    FROM velocity_features
    WHERE transaction_date IS NOT NULL AND (transactions_last_hour > 3 OR amount_last_hour > 5000)
), starts AS (
    SELECT sender_wallet_id, transaction_date, transaction_date AS burst_start
    FROM alerted
    WHERE goes_on IS NOT TRUE
)
SELECT sender_wallet_id, burst_start, max(transaction_date) AS burst_end, count(*) AS alerts,
       sum(amount) AS alerted_amount, max(transactions_last_hour) AS peak_hourly_count
FROM alerted ASOF JOIN starts USING (sender_wallet_id, transaction_date)
GROUP BY ALL
