-- Distinct users in the 1, 7 and 30 days that end with each calendar day.
-- uses: user_activity
WITH calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
               AS today
    FROM user_activity
), counted AS (
    SELECT today, count(DISTINCT user_id) FILTER (activity_date = today) AS dau,
           count(DISTINCT user_id) FILTER (activity_date > today - 7) AS active_7d,
           count(DISTINCT user_id) AS active_30d
    FROM calendar LEFT JOIN user_activity ON activity_date BETWEEN today - 29 AND today
    GROUP BY today
)
SELECT today AS activity_date, dau, active_7d, active_30d,
       dau / nullif(active_30d, 0) AS stickiness,
       lag(dau, 7) OVER (ORDER BY today) AS dau_7_days_ago,
       (dau - dau_7_days_ago) / nullif(dau_7_days_ago, 0) AS wow_growth
FROM counted
