-- What each user of a paid tier has paid.
-- uses: memberships
SELECT user_id, account_tier, tenure AS tenure_months, tenure % 12 AS months_active,
       (price * months_active)::DECIMAL(38,2) AS subscription_revenue,
       (price * tenure)::DECIMAL(38,2) AS lifetime_subscription_revenue
FROM memberships
WHERE price IS NOT NULL
