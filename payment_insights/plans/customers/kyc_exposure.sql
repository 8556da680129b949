-- Users, their payments and their open loans per identity-check status and tier.
-- uses: completed_payments
WITH facts (user_id, kind, amount) AS (
    SELECT user_id, 'user', NULL FROM users
    UNION ALL SELECT user_id, 'payment', amount FROM completed_payments
    UNION ALL SELECT user_id, 'loan', loan_amount FROM loan_applications
              WHERE loan_status = 'Disbursed'
)
SELECT kyc_status, account_tier,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (is_active) AS active_accounts,
       count(DISTINCT user_id) FILTER (kind = 'payment') AS paying_users,
       count(*) FILTER (kind = 'payment') AS payments,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0) AS payment_volume,
       count(*) FILTER (kind = 'loan') AS open_loans,
       coalesce(sum(amount) FILTER (kind = 'loan'), 0) AS open_principal
FROM users JOIN facts USING (user_id)
GROUP BY ALL
