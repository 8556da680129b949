-- The senders ranked by their total revenue.
-- uses: combine_revenue
SELECT * EXCLUDE (total_loans), rank() OVER by_value AS customer_value_rank
FROM combine_revenue
WINDOW by_value AS (ORDER BY total_customer_ltv DESC)
