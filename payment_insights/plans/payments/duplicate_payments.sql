-- Completed payments that repeat an equal one within a minute, in chains.
WITH spaced AS (
    SELECT *, [sender_wallet_id::TEXT, receiver_wallet_id::TEXT, transaction_type, amount::TEXT,
               currency] AS likeness,
           transaction_date <= INTERVAL 60 SECOND + lag(transaction_date) OVER (
               PARTITION BY likeness ORDER BY transaction_date, transaction_id
           ) AS repeats
    FROM wallet_transactions
    WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL
      AND sender_wallet_id IS NOT NULL AND amount IS NOT NULL
), chained AS (
    SELECT *, count(*) FILTER (repeats IS NOT TRUE) OVER (
               PARTITION BY likeness ORDER BY transaction_date, transaction_id
           ) AS chain_number
    FROM spaced
)
SELECT transaction_id, first_value(transaction_id) OVER in_chain AS original_transaction_id,
       row_number() OVER in_chain - 1 AS repeat_number, sender_wallet_id, amount, transaction_date
FROM chained
WINDOW in_chain AS (PARTITION BY likeness, chain_number ORDER BY transaction_date, transaction_id)
QUALIFY repeat_number > 0
