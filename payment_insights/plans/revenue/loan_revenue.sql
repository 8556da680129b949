-- Each borrower's earning loans and their interest.
-- uses: exact_interest
SELECT user_id, total_loans, principal AS total_loan_amount,
       rounded(interest_units, 12000000) AS total_interest_revenue
FROM exact_interest
