-- Daily activity, recomputed in full from the current version of every transaction.
-- uses: stream_merge_transactions
SELECT transaction_date::DATE AS activity_date, count(DISTINCT user_id) AS dau,
       count(*) AS total_transactions, sum(amount) AS total_volume
FROM stream_merge_transactions JOIN wallets ON wallet_id = sender_wallet_id
WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL
GROUP BY ALL
