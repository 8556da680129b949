-- Completed transactions with the customer who sent them.
SELECT payment.*, sender.user_id, sender.username, sender.account_tier, sender.registration_date
FROM wallet_transactions AS payment, wallets AS source, users AS sender
WHERE payment.transaction_status = 'Completed'
  AND source.wallet_id = payment.sender_wallet_id
  AND sender.user_id = source.user_id
