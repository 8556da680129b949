-- Decisions on what was known before each application.
-- uses: loan_score_factors, loan_recommendations
SELECT loan_id, user_id, default_risk_score, recommendation
FROM loan_score_factors
JOIN loan_applications USING (loan_id)
ASOF JOIN loan_recommendations USING (default_risk_score)
