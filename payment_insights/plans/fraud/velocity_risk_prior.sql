-- Velocity alerts with the mean taken over strictly earlier payments.
-- uses: dated_payments, velocity_scores, velocity_categories
WITH earlier AS (
    SELECT transaction_id, amount, sum(amount) OVER so_far AS total,
           count(amount) OVER so_far AS amounts
    FROM dated_payments
    WINDOW so_far AS (PARTITION BY sender_wallet_id ORDER BY transaction_date
                      RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), rescored AS (
    SELECT transaction_id, sender_wallet_id, transactions_last_hour, amount_last_hour,
           total / amounts AS prior_average,
           count_points + volume_points
               + CASE WHEN amount * amounts > 5 * total THEN 30
                      WHEN amount * amounts > 3 * total THEN 20
                      WHEN amount * amounts > 2 * total THEN 10
                      ELSE 0 END AS risk_score
    FROM earlier JOIN velocity_scores USING (transaction_id)
)
SELECT * FROM rescored ASOF JOIN velocity_categories USING (risk_score)
WHERE rescored.risk_score > 0
