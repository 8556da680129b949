-- Each transaction's first promptly published Completed message, if its sender is a user.
WITH firsts AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM transaction_feed
    WHERE transaction_status = 'Completed'
      AND published_at BETWEEN transaction_date AND transaction_date + INTERVAL 2 HOUR
    ORDER BY published_at, message_id
)
SELECT firsts.*, user_id
FROM firsts JOIN wallets ON wallet_id = sender_wallet_id JOIN users USING (user_id)
