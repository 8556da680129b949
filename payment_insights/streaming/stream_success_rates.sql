-- First outcomes per device, in hours that start every quarter of an hour.
WITH outcomes AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM transaction_feed
    WHERE transaction_status IN ('Completed', 'Failed')
    ORDER BY published_at, message_id
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM outcomes
)
SELECT window_start, device_type,
       count(*) FILTER (transaction_status = 'Completed') AS completed,
       count(*) - completed AS failed, completed / count(*) AS success_rate
FROM windowed
GROUP BY window_start, device_type
