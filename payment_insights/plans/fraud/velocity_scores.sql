-- The velocity points of every payment.
-- uses: velocity_features
SELECT transaction_id, sender_wallet_id, transactions_last_hour, amount_last_hour,
       user_avg_transaction,
       CASE WHEN transactions_last_hour > 10 THEN 30
            WHEN transactions_last_hour > 5 THEN 20
            WHEN transactions_last_hour > 3 THEN 10
            ELSE 0 END AS count_points,
       CASE WHEN amount * baseline_amounts > 5 * baseline_total THEN 30
            WHEN amount * baseline_amounts > 3 * baseline_total THEN 20
            WHEN amount * baseline_amounts > 2 * baseline_total THEN 10
            ELSE 0 END AS size_points,
       CASE WHEN amount_last_hour > 10000 THEN 25
            WHEN amount_last_hour > 5000 THEN 15
            ELSE 0 END AS volume_points,
       count_points + size_points + volume_points AS risk_score
FROM velocity_features
