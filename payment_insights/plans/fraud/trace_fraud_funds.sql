-- Payments that follow confirmed fraud in steps of at most a day.
-- uses: confirmed_fraud
WITH RECURSIVE payments AS (
    SELECT * FROM wallet_transactions LEFT JOIN confirmed_fraud USING (transaction_id)
    WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL AND amount > 0
), walks (transaction_id, hops, origin_transaction_id, wallet_id, arrived) AS (
    SELECT transaction_id, 0, transaction_id, receiver_wallet_id, transaction_date
    FROM payments
    WHERE is_fraud
    UNION
    SELECT onward.transaction_id, hops + 1, origin_transaction_id, onward.receiver_wallet_id,
           onward.transaction_date
    FROM walks JOIN payments AS onward ON onward.sender_wallet_id = walks.wallet_id
    WHERE onward.is_fraud IS NULL
      AND onward.transaction_date > arrived AND onward.transaction_date <= arrived + INTERVAL 1 DAY
)
SELECT transaction_id, hops, origin_transaction_id, sender_wallet_id, receiver_wallet_id, amount
FROM walks JOIN payments USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY hops, origin_transaction_id) = 1
