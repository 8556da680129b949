-- Revenue per tenth of the ranked customers.
-- uses: customer_lifetime_value
WITH placed AS (
    SELECT *, (10 * (customer_value_rank - 1) // count(*) OVER () + 1)::INT AS decile
    FROM customer_lifetime_value
), deciles AS (
    SELECT decile, count(*) AS customers, min(total_customer_ltv) AS min_ltv,
           max(total_customer_ltv) AS max_ltv, sum(total_customer_ltv) AS total_ltv,
           coalesce(sum(transaction_fee_revenue), 0) AS fee_revenue,
           sum(loan_interest_revenue) AS interest_revenue,
           sum(subscription_revenue) AS subscription_revenue
    FROM placed
    GROUP BY decile
)
SELECT *, total_ltv / nullif(sum(total_ltv) OVER (), 0) AS revenue_share,
       sum(total_ltv) OVER (ORDER BY decile) / nullif(sum(total_ltv) OVER (), 0) AS cumulative_share
FROM deciles
