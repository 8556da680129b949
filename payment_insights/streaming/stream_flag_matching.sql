-- Flags raised within a day after their transaction.
SELECT flag_id, transaction_id, flag_type, risk_score, sender_wallet_id, receiver_wallet_id, amount,
       (epoch_us(flagged_date) - epoch_us(transaction_date)) / 1e6 AS seconds_to_flag
FROM fraud_flags JOIN wallet_transactions USING (transaction_id)
WHERE flagged_date BETWEEN transaction_date AND transaction_date + INTERVAL 24 HOUR
