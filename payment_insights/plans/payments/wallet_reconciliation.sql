-- Wallets whose balance or last date disagrees with their entries.
-- uses: ledger_entries
SELECT wallet_id, balance,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS inflow,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS outflow,
       balance - inflow + outflow AS difference,
       max(transaction_date)::DATE AS latest_activity,
       difference IS DISTINCT FROM 0 AS balance_break,
       latest_activity IS DISTINCT FROM last_transaction_date AS date_break
FROM wallets LEFT JOIN ledger_entries USING (wallet_id)
GROUP BY wallet_id, balance, last_transaction_date
HAVING balance_break OR date_break
