-- Each device's daily success rate against the seven days before.
WITH daily AS (
    SELECT transaction_date::DATE AS activity_date, device_type, count(*) AS attempts,
           count(*) FILTER (transaction_status = 'Completed') AS good
    FROM wallet_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.attempts), 0)::BIGINT AS baseline_attempts,
           coalesce(sum(earlier.good), 0) AS baseline_good
    FROM daily AS today
    LEFT JOIN daily AS earlier
      ON earlier.device_type IS NOT DISTINCT FROM today.device_type
     AND today.activity_date - earlier.activity_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT activity_date, device_type, attempts, good / attempts AS success_rate, baseline_attempts,
       baseline_good / nullif(baseline_attempts, 0) AS baseline_rate,
       attempts >= 20 AND baseline_attempts >= 20
           AND 10 * (baseline_good * attempts - good * baseline_attempts)
               > attempts * baseline_attempts AS is_drop
FROM compared
