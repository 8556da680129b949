-- The scorecard points of each application.
-- uses: loan_facts, loan_recommendations
WITH points AS (
    SELECT loan_id, user_id,
           CASE WHEN credit_score < 550 THEN 40
                WHEN credit_score < 600 THEN 30
                WHEN credit_score < 650 THEN 20
                WHEN credit_score < 700 THEN 10
                ELSE 0 END AS credit_points,
           CASE WHEN 100 * due > 50 * earned THEN 30
                WHEN 100 * due > 40 * earned THEN 20
                WHEN 100 * due > 30 * earned THEN 10
                ELSE 0 END AS payment_points,
           CASE WHEN employment_status = 'Unemployed' THEN 20
                WHEN employment_status = 'Self-Employed' THEN 10
                ELSE 0 END AS employment_points,
           CASE WHEN transaction_count_last_90_days < 5 THEN 10 ELSE 0 END AS activity_points,
           credit_points + payment_points + employment_points + activity_points
               AS default_risk_score
    FROM loan_facts
)
SELECT * FROM points ASOF JOIN loan_recommendations USING (default_risk_score)
