-- Transactions with open flags and no confirmed one, in working order.
-- uses: confirmed_fraud
WITH sent AS (
    SELECT transaction_id, user_id, amount
    FROM wallet_transactions LEFT JOIN wallets ON wallet_id = sender_wallet_id
), waiting AS (
    SELECT sent.*, count(*) AS open_flags, max(risk_score) AS top_risk_score,
           min(flagged_date) AS waiting_since
    FROM sent
    JOIN fraud_flags USING (transaction_id)
    ANTI JOIN confirmed_fraud USING (transaction_id)
    WHERE investigation_status = 'Open'
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY top_risk_score DESC NULLS LAST, waiting_since NULLS LAST, transaction_id
       ) AS queue_position,
       *,
       (SELECT count(*) FROM sent JOIN confirmed_fraud USING (transaction_id)
        WHERE sent.user_id = waiting.user_id) AS user_confirmed_frauds
FROM waiting
