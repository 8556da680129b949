-- Each failed payment with the earliest equal payment that completed within the next hour.
SELECT failure.transaction_id, failure.sender_wallet_id, failure.amount,
       retry.transaction_id AS retry_transaction_id,
       (epoch_us(retry.transaction_date) - epoch_us(failure.transaction_date)) / 1e6
           AS seconds_to_recovery
FROM wallet_transactions AS failure
LEFT JOIN wallet_transactions AS retry
  ON retry.transaction_status = 'Completed'
 AND retry.sender_wallet_id = failure.sender_wallet_id
 AND retry.amount = failure.amount
 AND retry.receiver_wallet_id IS NOT DISTINCT FROM failure.receiver_wallet_id
 AND retry.currency IS NOT DISTINCT FROM failure.currency
 AND retry.transaction_date > failure.transaction_date
 AND retry.transaction_date <= failure.transaction_date + INTERVAL 1 HOUR
WHERE failure.transaction_status = 'Failed' AND failure.transaction_date IS NOT NULL
  AND failure.sender_wallet_id IS NOT NULL AND failure.amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY failure.transaction_id ORDER BY retry.transaction_date, retry.transaction_id
) = 1
