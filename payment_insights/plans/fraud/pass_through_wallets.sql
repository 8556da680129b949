-- Wallets with a debit of 80 to 100% of the credit directly before it, within a day.
-- uses: ledger_entries
WITH entries AS (
    SELECT *, (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER in_order)) / 1e6
                  AS seconds,
           side = 'debit' AND lag(side) OVER in_order = 'credit' AND seconds > 0
               AND seconds <= 86400 AND amount <= lag(amount) OVER in_order
               AND amount >= 0.8 * lag(amount) OVER in_order AS is_relay
    FROM ledger_entries
    WHERE wallet_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
    WINDOW in_order AS (PARTITION BY wallet_id ORDER BY transaction_date, transaction_id, side DESC)
)
SELECT wallet_id, count(*) FILTER (side = 'credit') AS credits,
       count(*) FILTER (is_relay) AS relays, sum(amount) FILTER (is_relay) AS relayed_amount,
       min(seconds) FILTER (is_relay) AS quickest_relay_seconds, relays / credits AS relay_share
FROM entries
GROUP BY wallet_id
HAVING relays > 0
