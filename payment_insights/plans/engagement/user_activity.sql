-- The payments that make a known user active on a known day.
-- uses: wallet_payments
SELECT * FROM wallet_payments WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
