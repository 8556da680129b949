-- Each sender's three revenue streams, added up in twelve-millionths and rounded once.
-- uses: fee_revenue, exact_interest, memberships
WITH streams AS (
    SELECT fee_revenue.*, tenure % 12 AS months, coalesce(total_loans, 0) AS loans,
           coalesce(interest_units, 0) AS interest, coalesce(price * months, 0) AS subscriptions,
           interest + 120 * coalesce(100000 * transaction_fee_revenue, 0)::HUGEINT
               + 12000000 * subscriptions::HUGEINT AS units,
           rounded(units, 12000000) AS total, (100 * total)::HUGEINT AS total_cents
    FROM fee_revenue JOIN memberships USING (user_id) LEFT JOIN exact_interest USING (user_id)
)
SELECT user_id, username, account_tier, registration_date, months AS months_active,
       total_transactions, total_transaction_volume,
       transaction_fee_revenue::DECIMAL(38,2) AS transaction_fee_revenue, loans AS total_loans,
       rounded(interest, 12000000) AS loan_interest_revenue,
       subscriptions::DECIMAL(38,2) AS subscription_revenue, total AS total_customer_ltv,
       rounded(total_cents, 100 * months) AS avg_monthly_revenue
FROM streams
