-- Verdicts and confirmed money per month and flag type.
WITH marked AS (
    SELECT fraud_flags.*, date_trunc('month', flagged_date)::DATE AS flag_month, amount,
           investigation_status = 'Confirmed_Fraud' AND payment.transaction_id IS NOT NULL
               AND flag_id = min(flag_id) OVER (
                   PARTITION BY flag_month, flag_type, investigation_status, transaction_id
               ) AS carries_money
    FROM fraud_flags LEFT JOIN wallet_transactions AS payment USING (transaction_id)
)
SELECT flag_month, flag_type, count(*) AS flags,
       count(*) FILTER (investigation_status = 'Open') AS open_flags,
       count(*) FILTER (investigation_status = 'Cleared') AS cleared_flags,
       count(*) FILTER (investigation_status = 'Confirmed_Fraud') AS confirmed_flags,
       confirmed_flags / nullif(confirmed_flags + cleared_flags, 0) AS confirmation_rate,
       avg(risk_score) AS avg_risk_score,
       count(*) FILTER (carries_money) AS confirmed_transactions,
       coalesce(sum(amount) FILTER (carries_money), 0) AS confirmed_amount
FROM marked
GROUP BY flag_month, flag_type
