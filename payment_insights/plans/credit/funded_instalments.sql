-- The instalments of each loan that was paid out.
WITH running AS (
    SELECT *, (100 * loan_amount)::HUGEINT
                  * (120000 + (100 * interest_rate)::HUGEINT * loan_term_months) AS scaled_due
    FROM loan_applications
    WHERE loan_status IN ('Disbursed', 'Repaid', 'Defaulted') AND scaled_due IS NOT NULL
      AND loan_term_months BETWEEN 1 AND datediff('month', approval_date, DATE '9999-12-31')
), instalments AS (
    SELECT *, rounded(scaled_due, 12000000) AS total, (100 * total)::HUGEINT AS total_cents,
           rounded(total_cents, 100 * loan_term_months) AS regular,
           unnest(generate_series(1, loan_term_months))::INT AS instalment
    FROM running
)
SELECT loan_id, instalment, (approval_date + to_months(instalment))::DATE AS due_date,
       if(instalment = loan_term_months, total - (instalment - 1) * regular, regular) AS payment,
       total - sum(payment) OVER (PARTITION BY loan_id ORDER BY instalment) AS remaining
FROM instalments
