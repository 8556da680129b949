-- Outcomes per application month and credit band.
WITH loans AS (
    SELECT *, loan_status IN ('Disbursed', 'Repaid', 'Defaulted') AS was_funded,
           credit_score // 50 * 50 AS band_start
    FROM loan_applications
)
SELECT date_trunc('month', application_date)::DATE AS vintage,
       CASE WHEN credit_score IS NULL THEN 'unknown'
            WHEN band_start < 550 THEN 'below 550'
            WHEN band_start >= 700 THEN '700 and up'
            ELSE format('{}-{}', band_start, band_start + 49) END AS credit_band,
       count(*) AS applications,
       count(*) FILTER (loan_status = 'Rejected') AS rejected,
       count(*) FILTER (was_funded) AS funded,
       count(*) FILTER (loan_status = 'Repaid') AS repaid,
       count(*) FILTER (loan_status = 'Defaulted') AS defaulted,
       coalesce(sum(loan_amount) FILTER (was_funded), 0) AS funded_principal,
       coalesce(sum(loan_amount) FILTER (loan_status = 'Defaulted'), 0) AS defaulted_principal,
       defaulted / nullif(repaid + defaulted, 0) AS default_rate,
       sum(loan_amount::DECIMAL(30,2) * interest_rate) FILTER (was_funded)
           / nullif(sum(loan_amount) FILTER (was_funded AND interest_rate IS NOT NULL), 0)
           AS weighted_interest_rate
FROM loans
GROUP BY 1, 2
