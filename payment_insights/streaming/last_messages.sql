-- The last message about each transaction.
SELECT DISTINCT ON (transaction_id) *
FROM transaction_feed
ORDER BY published_at DESC, message_id DESC
