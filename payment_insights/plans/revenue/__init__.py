"""Revenue from fees, foreign exchange, interest and subscriptions, per customer and per month."""
