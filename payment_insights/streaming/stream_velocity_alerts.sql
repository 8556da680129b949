-- Velocity alerts over the feed's payments, against the mean of the earlier ones.
-- uses: prompt_payments, velocity_categories
WITH features AS (
    SELECT *, count(*) OVER recent AS transactions_last_hour,
           sum(amount) OVER recent AS amount_last_hour,
           sum(amount) OVER earlier AS total, count(amount) OVER earlier AS amounts
    FROM prompt_payments
    WINDOW wallet AS (PARTITION BY sender_wallet_id ORDER BY transaction_date),
           recent AS (wallet RANGE INTERVAL 1 HOUR PRECEDING),
           earlier AS (wallet RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), scored AS (
    SELECT transaction_id, sender_wallet_id, transaction_date, transactions_last_hour,
           amount_last_hour,
           CASE WHEN transactions_last_hour > 10 THEN 30
                WHEN transactions_last_hour > 5 THEN 20
                WHEN transactions_last_hour > 3 THEN 10
                ELSE 0 END
           + CASE WHEN amount * amounts > 5 * total THEN 30
                  WHEN amount * amounts > 3 * total THEN 20
                  WHEN amount * amounts > 2 * total THEN 10
                  ELSE 0 END
           + CASE WHEN amount_last_hour > 10000 THEN 25
                  WHEN amount_last_hour > 5000 THEN 15
                  ELSE 0 END AS risk_score
    FROM features
)
SELECT * FROM scored ASOF JOIN velocity_categories USING (risk_score)
WHERE scored.risk_score > 0
