-- Each wallet's entries in order, with a running balance.
-- uses: ledger_entries
SELECT wallet_id, row_number() OVER so_far AS entry_number, transaction_id, side, transaction_date,
       if(side = 'debit', -amount, amount) AS signed_amount,
       sum(signed_amount) OVER so_far AS running_balance
FROM ledger_entries SEMI JOIN wallets USING (wallet_id)
WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW so_far AS (PARTITION BY wallet_id ORDER BY transaction_date, transaction_id, side DESC)
