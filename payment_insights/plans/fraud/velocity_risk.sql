-- The payments with a positive velocity score.
-- uses: velocity_features, velocity_scores, velocity_categories
WITH features AS (
    SELECT *, (100 * baseline_total)::HUGEINT AS baseline_cents FROM velocity_features
)
SELECT transaction_id, username, amount, transaction_date, features.transactions_last_hour,
       features.amount_last_hour,
       rounded(baseline_cents, 100 * baseline_amounts) AS user_avg_transaction,
       risk_score, risk_category
FROM features
JOIN velocity_scores USING (transaction_id)
JOIN users USING (user_id)
ASOF JOIN velocity_categories USING (risk_score)
WHERE velocity_scores.risk_score > 0
