-- The findings of the four rules that have no flag yet.
-- uses: dated_payments, velocity_scores
WITH facts AS (
    SELECT transaction_id, transaction_date, amount, count_points + volume_points AS pace,
           count(amount) OVER wallet AS amounts, sum(amount) OVER wallet AS total,
           transaction_date - lag(transaction_date) OVER timeline AS gap,
           country_code <> lag(country_code) OVER timeline AS moved,
           device_type <> lag(device_type) OVER timeline AS switched
    FROM dated_payments JOIN velocity_scores USING (transaction_id, sender_wallet_id)
    WINDOW wallet AS (PARTITION BY sender_wallet_id),
           timeline AS (PARTITION BY user_id ORDER BY nth)
), findings AS (
    SELECT transaction_id, transaction_date, 'Velocity' AS flag_type, pace AS score FROM facts
    UNION ALL
    SELECT transaction_id, transaction_date, 'Amount_Anomaly',
           CASE WHEN amount * amounts > 5 * total THEN 30
                WHEN amount * amounts > 3 * total THEN 20
                ELSE 10 END
    FROM facts WHERE amount * amounts > 2 * total
    UNION ALL
    SELECT transaction_id, transaction_date, 'Geographic',
           CASE WHEN gap < INTERVAL 4 HOUR THEN 60 ELSE 30 END
    FROM facts WHERE moved AND gap < INTERVAL 12 HOUR
    UNION ALL
    SELECT transaction_id, transaction_date, 'Device_Change', 15
    FROM facts WHERE switched AND gap < INTERVAL 12 HOUR
)
SELECT (SELECT coalesce(max(flag_id), 0) FROM fraud_flags)
           + row_number() OVER (ORDER BY transaction_id, flag_type) AS flag_id,
       transaction_id, flag_type, score::DECIMAL(5,2) AS risk_score,
       transaction_date AS flagged_date, 'Open' AS investigation_status
FROM findings ANTI JOIN fraud_flags USING (transaction_id, flag_type)
WHERE score > 0
