-- Each user's earning loans, with the interest in twelve-millionths so that it is a whole number.
SELECT user_id, count(loan_id) AS total_loans, sum(loan_amount) AS principal,
       sum((100 * loan_amount)::HUGEINT * (100 * interest_rate)::HUGEINT * loan_term_months)
           AS interest_units
FROM loan_applications
WHERE loan_status IN ('Disbursed', 'Repaid')
GROUP BY ALL
