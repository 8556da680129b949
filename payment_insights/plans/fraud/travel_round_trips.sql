-- Stays in one country that lie, within twelve hours, between two stays in another.
-- uses: dated_payments
WITH located AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY nth)
              - row_number() OVER (PARTITION BY user_id, country_code ORDER BY nth) AS island
    FROM dated_payments
    WHERE country_code IS NOT NULL
)
SELECT user_id, arg_min(transaction_id, nth) AS first_transaction_id,
       lag(country_code) OVER stays AS home_country, country_code AS away_country,
       lag(max(transaction_date)) OVER stays AS left_at,
       lead(min(transaction_date)) OVER stays AS returned_at,
       count(*) AS payments, sum(amount) AS total_amount
FROM located
GROUP BY user_id, country_code, island
WINDOW stays AS (PARTITION BY user_id ORDER BY min(nth))
QUALIFY home_country = lead(country_code) OVER stays AND returned_at < left_at + INTERVAL 12 HOUR
