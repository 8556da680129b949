-- Travel alerts over the feed's payments.
-- uses: prompt_payments
SELECT transaction_id, user_id, transaction_date,
       lag(country_code) OVER timeline AS previous_country, country_code AS current_country,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER timeline)) / 3.6e9
           AS hours_between_transactions,
       if(hours_between_transactions < 4, 'Impossible Travel', 'Suspicious Travel') AS anomaly_type
FROM prompt_payments
WINDOW timeline AS (PARTITION BY user_id ORDER BY transaction_date, transaction_id)
QUALIFY previous_country <> current_country AND hours_between_transactions < 12
