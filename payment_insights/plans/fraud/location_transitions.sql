-- Each payment beside the one before it of the same user, with a travel class.
-- uses: completed_payments
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id ORDER BY transaction_date NULLS LAST, transaction_id
           ) AS nth
    FROM completed_payments
)
SELECT here.transaction_id, here.user_id, here.transaction_date, here.country_code,
       there.country_code AS previous_country, there.transaction_date AS previous_transaction_date,
       (epoch_us(here.transaction_date) - epoch_us(there.transaction_date)) / 3.6e9
           AS hours_since_last_transaction,
       if(here.country_code <> there.country_code AND hours_since_last_transaction < 12,
          if(hours_since_last_transaction < 4, 'Impossible Travel', 'Suspicious Travel'),
          'Normal') AS anomaly_type
FROM numbered AS here
LEFT JOIN numbered AS there ON there.user_id = here.user_id AND there.nth = here.nth - 1
