-- Each funded loan's standing at every month end from its approval through the reporting date.
-- uses: funded_instalments
WITH month_ends AS (
    SELECT loan_id, user_id, total_due, default_date,
           last_day(unnest(generate_series(
               date_trunc('month', approval_date), DATE '2024-06-30', INTERVAL 1 MONTH
           ))) AS day
    FROM (SELECT loan_id, sum(payment) AS total_due FROM funded_instalments GROUP BY loan_id)
    JOIN loan_applications USING (loan_id)
    LEFT JOIN loan_defaults USING (loan_id)
), repaid AS (
    SELECT month_ends.*, coalesce(sum(amount) FILTER (paid_at::DATE <= day), 0) AS paid
    FROM month_ends LEFT JOIN loan_repayments USING (loan_id)
    GROUP BY ALL
), compared AS (
    SELECT repaid.*, coalesce(sum(payment) FILTER (due_date < day), 0) AS fallen_due,
           min(due_date) FILTER (total_due - remaining > paid) AS unpaid_since
    FROM repaid JOIN funded_instalments USING (loan_id)
    GROUP BY ALL
)
SELECT day, loan_id, user_id, total_due, paid, greatest(total_due - paid, 0) AS outstanding,
       greatest(fallen_due - paid, 0) AS overdue,
       greatest(day - unpaid_since, 0)::INT AS days_past_due,
       CASE WHEN default_date <= day THEN 'defaulted'
            WHEN outstanding = 0 THEN 'repaid'
            WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due <= 30 THEN '1-30'
            WHEN days_past_due <= 60 THEN '31-60'
            WHEN days_past_due <= 90 THEN '61-90'
            ELSE 'over 90' END AS state
FROM compared
