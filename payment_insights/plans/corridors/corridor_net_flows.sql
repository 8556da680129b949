-- Daily flows between two countries in both directions, per currency.
-- uses: cross_border_payments
WITH paired AS (
    SELECT *, list_sort([sender_country, receiver_country]) AS pair
    FROM cross_border_payments
    WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
)
SELECT transaction_date::DATE AS activity_date, pair[1] AS country_a, pair[2] AS country_b,
       currency, count(*) AS transaction_count,
       sum(if(sender_country = pair[1], amount, 0)) AS volume_a_to_b,
       sum(if(sender_country = pair[2], amount, 0)) AS volume_b_to_a,
       volume_a_to_b - volume_b_to_a AS net_a_to_b
FROM paired
GROUP BY 1, 2, 3, 4
