-- Completed payments between users, as domestic or cross-border.
-- uses: wallet_homes
SELECT transaction_id, transaction_date, amount, currency,
       payer.user_id AS sender_user_id, payer.country AS sender_country,
       payee.user_id AS receiver_user_id, payee.country AS receiver_country,
       if(sender_country <> receiver_country, 'Cross-Border', 'Domestic') AS transaction_category,
       if(transaction_category = 'Domestic', 0, amount * 0.03)::DECIMAL(38,4) AS fx_revenue
FROM wallet_transactions
JOIN wallet_homes AS payer ON payer.wallet_id = sender_wallet_id
JOIN wallet_homes AS payee ON payee.wallet_id = receiver_wallet_id
WHERE transaction_status = 'Completed'
