-- All users ranked by revenue over their whole tenure.
-- uses: fee_revenue, exact_interest, memberships
WITH streams AS (
    SELECT user_id, if(tenure < 0, 0, tenure) AS months,
           coalesce(transaction_fee_revenue, 0) AS fees, coalesce(interest_units, 0) AS interest,
           coalesce(price * months, 0) AS subscriptions,
           interest + 120 * (100000 * fees)::HUGEINT + 12000000 * subscriptions::HUGEINT AS units,
           rounded(units, 12000000) AS total, (100 * total)::HUGEINT AS total_cents
    FROM memberships LEFT JOIN fee_revenue USING (user_id) LEFT JOIN exact_interest USING (user_id)
)
SELECT user_id, months AS tenure_months, fees::DECIMAL(38,2) AS transaction_fee_revenue,
       rounded(interest, 12000000) AS loan_interest_revenue,
       subscriptions::DECIMAL(38,2) AS subscription_revenue, total AS total_customer_ltv,
       rounded(total_cents, 100 * months) AS avg_monthly_revenue,
       rank() OVER (ORDER BY total DESC) AS customer_value_rank
FROM streams
