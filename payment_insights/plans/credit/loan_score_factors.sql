-- Scores on the activity before the application, with the weightiest factor named.
-- uses: loan_facts, loan_scores
WITH points AS (
    SELECT loan_facts.*, credit_points, payment_points, employment_points,
           CASE WHEN transactions_before_application < 5 THEN 10 ELSE 0 END AS activity_points
    FROM loan_facts JOIN loan_scores USING (loan_id)
)
SELECT loan_id, credit_points, payment_points, employment_points, activity_points,
       credit_points + payment_points + employment_points + activity_points AS default_risk_score,
       CASE greatest(credit_points, payment_points, employment_points, activity_points)
            WHEN 0 THEN NULL
            WHEN credit_points THEN 'credit'
            WHEN payment_points THEN 'payment'
            WHEN employment_points THEN 'employment'
            ELSE 'activity' END AS main_reason,
       credit_score IS NULL OR due IS NULL OR employment_status IS NULL OR application_date IS NULL
           AS incomplete
FROM points
