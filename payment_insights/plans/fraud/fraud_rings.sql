-- Wallets connected by confirmed fraud, named by the smallest wallet that each can reach.
-- uses: confirmed_fraud
WITH RECURSIVE links AS (
    SELECT sender_wallet_id, receiver_wallet_id, amount
    FROM wallet_transactions JOIN confirmed_fraud USING (transaction_id)
    WHERE sender_wallet_id <> receiver_wallet_id
), neighbours (wallet_id, neighbour) AS (
    SELECT sender_wallet_id, receiver_wallet_id FROM links
    UNION SELECT receiver_wallet_id, sender_wallet_id FROM links
), reached (wallet_id, start) AS (
    SELECT wallet_id, wallet_id FROM neighbours
    UNION
    SELECT neighbour, start FROM reached JOIN neighbours USING (wallet_id) WHERE start < neighbour
), members AS (
    SELECT wallet_id, min(start) AS ring_id FROM reached GROUP BY wallet_id
), rings AS (
    SELECT ring_id, count(*) AS ring_transactions, coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN members ON wallet_id = receiver_wallet_id
    GROUP BY ring_id
)
SELECT wallet_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_wallets,
       ring_transactions, ring_amount
FROM members JOIN rings USING (ring_id)
