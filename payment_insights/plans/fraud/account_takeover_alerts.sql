-- Country jumps with a changed device or a new payee, and the hour that follows.
-- uses: dated_payments
WITH jumps AS (
    SELECT transaction_id, user_id, transaction_date,
           (device_type <> lag(device_type) OVER timeline) IS TRUE AS device_changed,
           receiver_wallet_id IS NOT NULL
               AND nth = min(nth) OVER (PARTITION BY user_id, receiver_wallet_id) AS new_receiver
    FROM dated_payments
    WINDOW timeline AS (PARTITION BY user_id ORDER BY nth)
    QUALIFY country_code <> lag(country_code) OVER timeline
        AND transaction_date < lag(transaction_date) OVER timeline + INTERVAL 12 HOUR
)
SELECT jumps.*, count(*) AS payments_next_hour, sum(later.amount) AS amount_next_hour
FROM jumps JOIN dated_payments AS later
  ON later.user_id = jumps.user_id
 AND later.transaction_date
     BETWEEN jumps.transaction_date AND jumps.transaction_date + INTERVAL 1 HOUR
WHERE device_changed OR new_receiver
GROUP BY ALL
