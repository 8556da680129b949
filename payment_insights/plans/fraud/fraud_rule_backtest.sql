-- What each velocity and travel cut-off alerts on, against the confirmed fraud.
-- uses: completed_payments, velocity_scores, classify_travel, confirmed_fraud
WITH judged AS (
    SELECT transaction_id, amount, risk_score, anomaly_type, is_fraud
    FROM completed_payments
    JOIN velocity_scores USING (transaction_id)
    JOIN classify_travel USING (transaction_id)
    LEFT JOIN confirmed_fraud USING (transaction_id)
), cut_offs (rule_name, threshold) AS (
    SELECT DISTINCT 'velocity', risk_score FROM judged WHERE risk_score > 0
    UNION ALL VALUES ('travel', 4), ('travel', 12)
)
SELECT rule_name, threshold, count(transaction_id) AS alerts, count(is_fraud) AS true_alerts,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS caught_amount,
       true_alerts / nullif(alerts, 0) AS alert_precision,
       true_alerts / (SELECT nullif(count(is_fraud), 0) FROM judged) AS alert_recall
FROM cut_offs LEFT JOIN judged
  ON if(rule_name = 'velocity', risk_score >= threshold,
        anomaly_type = 'Impossible Travel' OR threshold = 12 AND anomaly_type <> 'Normal')
GROUP BY rule_name, threshold
