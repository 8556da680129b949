-- Spending and fees per month, merchant category and currency.
-- uses: dated_payments
SELECT date_trunc('month', transaction_date)::DATE AS revenue_month, merchant_category, currency,
       count(DISTINCT user_id) AS payers, count(*) AS payments, sum(amount) AS volume,
       (volume * 0.015)::DECIMAL(38,2) AS fee_revenue,
       volume / nullif(sum(volume) OVER (PARTITION BY revenue_month, currency), 0) AS spending_share
FROM dated_payments
WHERE merchant_category IS NOT NULL AND amount IS NOT NULL
GROUP BY revenue_month, merchant_category, currency
