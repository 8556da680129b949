-- Instalments still to come and past default rates, per recommendation.
-- uses: loan_repayment_schedule, loan_score_factors, loan_recommendations
WITH to_come AS (
    SELECT loan_id, sum(payment) AS owed
    FROM loan_repayment_schedule JOIN loan_applications USING (loan_id)
    WHERE approval_date <= DATE '2024-06-30' AND due_date > DATE '2024-06-30'
    GROUP BY loan_id
    HAVING owed <> 0
)
SELECT recommendation, count(owed) AS running_loans, coalesce(sum(owed), 0) AS outstanding,
       count(*) FILTER (loan_status IN ('Repaid', 'Defaulted')) AS finished_loans,
       count(*) FILTER (loan_status = 'Defaulted') / nullif(finished_loans, 0) AS default_rate,
       outstanding * default_rate AS amount_at_risk
FROM loan_score_factors
JOIN loan_applications USING (loan_id)
ASOF JOIN loan_recommendations USING (default_risk_score)
LEFT JOIN to_come USING (loan_id)
GROUP BY recommendation
HAVING running_loans + finished_loans > 0
