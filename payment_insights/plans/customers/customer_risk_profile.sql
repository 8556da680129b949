-- Each user's value, alerts and latest loan decision.
-- uses: customer_lifetime_value, velocity_scores, classify_travel, loan_scores
WITH alerts AS (
    SELECT user_id, count(*) FILTER (risk_score > 0) AS velocity, max(risk_score) AS top_score,
           count(*) FILTER (anomaly_type LIKE '% Travel') AS travel
    FROM velocity_scores JOIN classify_travel USING (transaction_id)
    GROUP BY user_id
), decisions AS (
    SELECT DISTINCT ON (user_id) loan_scores.*
    FROM loan_scores JOIN loan_applications USING (loan_id, user_id)
    ORDER BY application_date DESC NULLS LAST, loan_id DESC
)
SELECT user_id, kyc_status, total_customer_ltv, customer_value_rank,
       coalesce(velocity, 0) AS velocity_alerts, coalesce(top_score, 0) AS top_velocity_score,
       coalesce(travel, 0) AS travel_alerts, loan_id AS latest_loan_id, default_risk_score,
       recommendation
FROM users
LEFT JOIN customer_lifetime_value USING (user_id)
LEFT JOIN alerts USING (user_id)
LEFT JOIN decisions USING (user_id)
