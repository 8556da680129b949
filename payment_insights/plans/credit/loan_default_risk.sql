-- The decision report.
-- uses: loan_facts, loan_scores
SELECT loan_id, username, loan_amount, credit_score,
       rounded(100 * principal_cents, income_cents) AS dti_ratio_pct,
       rounded(100 * due, earned) AS payment_to_income_pct,
       employment_status, transaction_count_last_90_days, default_risk_score, recommendation,
       loan_status
FROM loan_facts JOIN loan_scores USING (loan_id)
