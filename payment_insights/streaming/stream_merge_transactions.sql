-- The stored transactions with the feed applied.
-- uses: last_messages
SELECT * EXCLUDE (message_id, published_at), message_id AS last_message_id FROM last_messages
UNION ALL
SELECT *, NULL FROM wallet_transactions ANTI JOIN last_messages USING (transaction_id)
