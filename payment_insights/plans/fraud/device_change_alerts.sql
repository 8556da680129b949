-- Payments whose device differs from the user's last known one.
-- uses: dated_payments
SELECT transaction_id, user_id, transaction_date,
       lag(device_type) OVER timeline AS previous_device, device_type,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER timeline)) / 3.6e9
           AS hours_since_previous,
       nth = min(nth) OVER (PARTITION BY user_id, device_type) AS first_use
FROM dated_payments
WHERE device_type IS NOT NULL
WINDOW timeline AS (PARTITION BY user_id ORDER BY nth)
QUALIFY previous_device <> device_type
