-- The user and home country behind each owned wallet.
SELECT wallet_id, user_id, country FROM wallets JOIN users USING (user_id)
