-- Each payment's trailing hour, day and week over all wallets of its user.
-- uses: dated_payments
SELECT transaction_id, user_id,
       count(*) OVER one_hour AS payments_1h,
       count(*) OVER one_day AS payments_24h,
       count(*) OVER one_week AS payments_7d,
       sum(amount) OVER one_hour AS amount_1h,
       sum(amount) OVER one_day AS amount_24h,
       sum(amount) OVER one_week AS amount_7d,
       count(DISTINCT receiver_wallet_id) OVER one_day AS receivers_24h
FROM dated_payments
WINDOW timeline AS (PARTITION BY user_id ORDER BY transaction_date),
       one_hour AS (timeline RANGE INTERVAL 1 HOUR PRECEDING),
       one_day AS (timeline RANGE INTERVAL 24 HOUR PRECEDING),
       one_week AS (timeline RANGE INTERVAL 168 HOUR PRECEDING)
