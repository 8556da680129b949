-- The travel class of every payment.
-- uses: location_transitions
SELECT transaction_id, user_id, anomaly_type FROM location_transitions
