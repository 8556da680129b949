-- Outcomes per day, type and device, at four levels of detail.
SELECT grain,
       transaction_date::DATE AS activity_date,
       if(grain LIKE '%type%', transaction_type, NULL) AS transaction_type,
       if(grain LIKE '%device', device_type, NULL) AS device_type,
       count(*) AS attempts,
       count(*) FILTER (transaction_status = 'Completed') AS completed,
       count(*) FILTER (transaction_status = 'Failed') AS failed,
       count(*) FILTER (transaction_status = 'Pending') AS pending,
       count(*) FILTER (transaction_status = 'Reversed') AS reversed,
       completed / attempts AS success_rate
FROM wallet_transactions,
     unnest(['day_type_device', 'day_type', 'day_device', 'day']) AS levels (grain)
GROUP BY 1, 2, 3, 4
