-- Each corridor's months per currency, beside the month before.
-- uses: cross_border_payments
WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS activity_month, sender_country,
           receiver_country, currency, count(*) AS transaction_count, sum(amount) AS total_volume
    FROM cross_border_payments
    WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, (this.total_volume * 0.03)::DECIMAL(38,2) AS fx_revenue,
       earlier.total_volume AS previous_volume,
       (this.total_volume - previous_volume) / nullif(previous_volume, 0) AS growth,
       rank() OVER (PARTITION BY this.activity_month, this.currency ORDER BY this.total_volume DESC)
           AS corridor_rank
FROM months AS this
LEFT JOIN months AS earlier
  ON earlier.activity_month + INTERVAL 1 MONTH = this.activity_month
 AND earlier.sender_country = this.sender_country
 AND earlier.receiver_country = this.receiver_country
 AND earlier.currency IS NOT DISTINCT FROM this.currency
