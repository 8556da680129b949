-- The transactions that have a confirmed flag.
SELECT DISTINCT transaction_id, true AS is_fraud
FROM fraud_flags
WHERE investigation_status = 'Confirmed_Fraud'
