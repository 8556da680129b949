-- Each first-payment cohort's activity in every month since.
-- uses: user_activity
WITH cohorts AS (
    SELECT user_id, min(activity_month) AS cohort_month FROM user_activity GROUP BY user_id
), followed AS (
    SELECT *, unnest(generate_series(
               0, datediff('month', cohort_month, (SELECT max(activity_month) FROM user_activity))
           ))::INT AS months_since
    FROM cohorts
)
SELECT cohort_month, months_since, count(DISTINCT followed.user_id) AS cohort_size,
       count(DISTINCT paid.user_id) AS active_users, active_users / cohort_size AS retention_rate,
       coalesce(sum(amount), 0) AS volume
FROM followed LEFT JOIN user_activity AS paid
  ON paid.user_id = followed.user_id AND activity_month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
