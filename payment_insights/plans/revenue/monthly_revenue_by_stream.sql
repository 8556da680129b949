-- Every item of revenue, in twelve-millionths, added up per month through June 2024.
-- uses: completed_payments, cross_border_payments, memberships
WITH items (revenue_stream, earned, units) AS (
    SELECT 'fees', transaction_date, 1800 * (100 * amount)::HUGEINT FROM completed_payments
    UNION ALL
    SELECT 'fx', transaction_date, 3600 * (100 * amount)::HUGEINT FROM cross_border_payments
    UNION ALL
    SELECT 'interest',
           approval_date + to_months(unnest(generate_series(1, least(loan_term_months, 30000)))),
           (100 * loan_amount)::HUGEINT * (100 * interest_rate)::HUGEINT
    FROM loan_applications JOIN users USING (user_id)
    WHERE loan_status IN ('Disbursed', 'Repaid') AND loan_term_months >= 1
    UNION ALL
    SELECT 'subscriptions',
           registration_date + to_months(unnest(generate_series(1, tenure + 1))),
           12000000 * price::HUGEINT
    FROM memberships JOIN users USING (user_id)
), months AS (
    SELECT date_trunc('month', earned)::DATE AS revenue_month, revenue_stream,
           count(*) AS item_count, sum(units) AS total_units
    FROM items
    WHERE earned < DATE '2024-07-01' AND units IS NOT NULL
    GROUP BY ALL
)
SELECT revenue_month, revenue_stream, item_count, rounded(total_units, 12000000) AS revenue
FROM months
