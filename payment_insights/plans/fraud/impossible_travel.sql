-- The transitions that raise a travel alert.
-- uses: location_transitions, completed_payments
WITH jumps AS (
    SELECT *, epoch_us(transaction_date) - epoch_us(previous_transaction_date) AS gap
    FROM location_transitions
    WHERE anomaly_type LIKE '% Travel'
)
SELECT username, transaction_id, jumps.transaction_date, previous_country,
       jumps.country_code AS current_country,
       rounded(gap, 3600000000) AS hours_between_transactions, amount, anomaly_type
FROM jumps JOIN completed_payments USING (transaction_id)
