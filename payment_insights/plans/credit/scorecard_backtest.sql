-- Default rates per score, and the shares that a cut-off at that score rejects.
-- uses: loan_default_risk
WITH finished AS (
    SELECT default_risk_score, loan_amount, loan_status = 'Defaulted' AS failed
    FROM loan_default_risk
    WHERE loan_status IN ('Repaid', 'Defaulted')
)
SELECT default_risk_score, count(*) AS loans, count(*) FILTER (failed) AS defaulted_loans,
       defaulted_loans / loans AS default_rate,
       coalesce(sum(loan_amount) FILTER (failed), 0) AS defaulted_principal,
       (SELECT avg((default_risk_score >= cut_off.default_risk_score)::INT)
        FROM finished WHERE failed) AS defaults_caught_share,
       (SELECT avg((default_risk_score >= cut_off.default_risk_score)::INT)
        FROM finished WHERE NOT failed) AS repaid_lost_share
FROM finished AS cut_off
GROUP BY default_risk_score
