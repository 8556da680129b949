-- Totals per directed pair of countries.
-- uses: cross_border_payments
WITH pairs AS (
    SELECT sender_country, receiver_country, count(*) AS payments, count(amount) AS amounts,
           sum(amount) AS volume, (100 * volume)::HUGEINT AS cents,
           min(transaction_date) AS earliest, max(transaction_date) AS latest
    FROM cross_border_payments
    GROUP BY 1, 2
)
SELECT sender_country, receiver_country, payments AS transaction_count, volume AS total_volume,
       rounded(cents, 100 * amounts) AS avg_transaction_amount, volume * 0.03 AS total_fx_revenue,
       earliest AS first_transaction, latest AS last_transaction
FROM pairs
