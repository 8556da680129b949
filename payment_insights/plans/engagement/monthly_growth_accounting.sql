-- Each month's users by whether they were there the month before, or ever.
-- uses: user_activity
WITH calendar AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE
               AS activity_month
    FROM user_activity
), histories AS (
    SELECT list(DISTINCT activity_month) AS months FROM user_activity GROUP BY user_id
), states AS (
    SELECT activity_month, activity_month IN months AS is_active,
           (activity_month - INTERVAL 1 MONTH)::DATE IN months AS was_active,
           activity_month = list_min(months) AS is_new
    FROM calendar JOIN histories ON activity_month >= list_min(months)
)
SELECT activity_month, count(*) FILTER (is_active) AS mau, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_users,
       count(*) FILTER (was_active AND NOT is_active) AS lost_users
FROM states
GROUP BY activity_month
