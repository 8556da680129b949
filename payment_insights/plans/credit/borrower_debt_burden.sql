-- Each application with the applicant's other loans that run on its day.
WITH loans AS (
    SELECT *, if(loan_term_months >= 1,
                 loan_amount::DOUBLE * (1200 + interest_rate * loan_term_months) / 1200
                     / loan_term_months,
                 NULL) AS payment
    FROM loan_applications
)
SELECT own.loan_id, own.user_id, count(other.loan_id) AS running_loans,
       coalesce(fsum(other.payment), 0) AS running_payments,
       (own.payment + running_payments) / nullif(own.monthly_income, 0)
           AS combined_payment_to_income
FROM loans AS own
LEFT JOIN loans AS other
  ON other.user_id = own.user_id AND other.loan_id <> own.loan_id
 AND other.loan_status IN ('Disbursed', 'Repaid', 'Defaulted') AND other.loan_term_months >= 1
 AND other.approval_date <= own.application_date
 AND other.approval_date + to_months(greatest(0, least(other.loan_term_months, 240000)))
     > own.application_date
WHERE own.user_id IS NOT NULL AND own.application_date IS NOT NULL
GROUP BY own.loan_id, own.user_id, own.payment, own.monthly_income
