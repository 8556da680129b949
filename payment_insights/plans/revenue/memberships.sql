-- Each user's monthly price, and the whole months between registration and the reporting date.
WITH spans AS (
    SELECT *, DATE '2024-06-30' AS as_of, least(registration_date, as_of) AS earlier,
           greatest(registration_date, as_of) AS later
    FROM users
)
SELECT user_id, account_tier,
       CASE account_tier WHEN 'Premium' THEN 10 WHEN 'Business' THEN 25 END AS price,
       (sign(as_of - registration_date)
           * (datediff('month', earlier, later) - (day(later) < day(earlier))::INT))::INT AS tenure
FROM spans
