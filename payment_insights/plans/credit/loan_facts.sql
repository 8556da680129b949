-- What the scorecards look at. Payment-to-income is the fraction `due` / `earned`.
-- uses: applicant_activity
SELECT loans.*, username, transaction_count_last_90_days, transactions_before_application,
       (100 * loan_amount)::HUGEINT AS principal_cents,
       (100 * monthly_income)::HUGEINT * loan_term_months AS income_cents,
       sign(income_cents) * principal_cents
           * (120000 + (100 * interest_rate)::HUGEINT * loan_term_months) AS due,
       120000 * abs(income_cents) AS earned
FROM loan_applications AS loans
JOIN users USING (user_id)
JOIN applicant_activity USING (loan_id)
WHERE monthly_income IS DISTINCT FROM 0 AND loan_term_months IS DISTINCT FROM 0
