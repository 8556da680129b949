-- Completed payments from existing wallets, owned or not, with their day and month.
SELECT user_id, amount, transaction_date::DATE AS activity_date,
       date_trunc('month', activity_date)::DATE AS activity_month
FROM wallet_transactions JOIN wallets ON wallet_id = sender_wallet_id
WHERE transaction_status = 'Completed'
