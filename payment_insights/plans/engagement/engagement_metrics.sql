-- Each active day with its month's users and the active day seven places before.
-- uses: daily_active_users, monthly_active_users
WITH days AS (
    SELECT *, (100 * total_volume)::HUGEINT AS cents,
           row_number() OVER (ORDER BY activity_date NULLS LAST) AS place
    FROM daily_active_users
)
SELECT activity_date, dau, total_transactions, total_volume AS daily_volume,
       rounded(total_transactions, dau) AS avg_transactions_per_user,
       rounded(cents, 100 * dau) AS avg_volume_per_user,
       mau, rounded(100 * dau, mau) AS dau_mau_ratio, earlier AS dau_7_days_ago,
       rounded(100 * dau - 100 * earlier, earlier) AS wow_growth_pct
FROM days
LEFT JOIN (SELECT place + 7 AS place, dau AS earlier FROM days) USING (place)
LEFT JOIN monthly_active_users ON last_day(activity_month) = last_day(activity_date)
