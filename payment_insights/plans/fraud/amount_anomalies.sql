-- Amounts more than five median deviations above their user's median in that currency.
-- uses: completed_payments
WITH amounts AS (
    SELECT transaction_id, user_id, currency, amount FROM completed_payments
    WHERE amount IS NOT NULL
), baselines AS (
    SELECT user_id, currency, count(*) AS size, list(amount ORDER BY amount) AS sorted
    FROM amounts
    GROUP BY ALL
), medians AS (
    SELECT *, sorted[(size + 1) // 2] AS median_amount FROM baselines
), spreads AS (
    SELECT *, list_sort([abs(x - median_amount) FOR x IN sorted])[(size + 1) // 2]::DECIMAL(38,2)
                  AS median_deviation
    FROM medians
)
SELECT amounts.*, median_amount, median_deviation, size AS group_payments
FROM amounts JOIN spreads
  ON spreads.user_id = amounts.user_id AND spreads.currency IS NOT DISTINCT FROM amounts.currency
WHERE size >= 5 AND median_deviation > 0 AND amount - median_amount > 5 * median_deviation
