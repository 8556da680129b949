"""Active user, growth and retention metrics. Activity is defined as sending a completed payment."""
