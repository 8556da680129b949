-- Transactions that start as Pending and have not settled when the feed passes their deadline.
WITH firsts AS (
    SELECT DISTINCT ON (transaction_id) *, published_at + INTERVAL 1 HOUR AS deadline
    FROM transaction_feed
    ORDER BY published_at, message_id
)
SELECT transaction_id, sender_wallet_id, amount, device_type, published_at AS pending_since
FROM firsts
WHERE transaction_status = 'Pending'
  AND deadline < (SELECT max(published_at) FROM transaction_feed)
  AND NOT EXISTS (
      SELECT 1 FROM transaction_feed AS later
      WHERE later.transaction_id = firsts.transaction_id AND later.published_at <= deadline
        AND later.transaction_status IN ('Completed', 'Failed', 'Reversed')
  )
