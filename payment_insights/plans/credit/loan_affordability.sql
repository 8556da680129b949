-- The affordability ratios of the applications without a zero divisor.
SELECT loan_id, user_id,
       loan_amount::DOUBLE / loan_term_months / monthly_income AS dti_ratio,
       loan_amount::DOUBLE * (1200 + interest_rate * loan_term_months) / 1200 / loan_term_months
           AS monthly_payment,
       monthly_payment / monthly_income AS payment_to_income_ratio
FROM loan_applications
WHERE monthly_income IS DISTINCT FROM 0 AND loan_term_months IS DISTINCT FROM 0
