-- The debit and the credit of every completed transaction.
SELECT sender_wallet_id AS wallet_id, 'debit' AS side, transaction_id, transaction_date, amount
FROM wallet_transactions
WHERE transaction_status = 'Completed'
UNION ALL
SELECT receiver_wallet_id, 'credit', transaction_id, transaction_date, amount
FROM wallet_transactions
WHERE transaction_status = 'Completed'
