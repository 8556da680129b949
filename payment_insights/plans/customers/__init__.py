"""Customer analytics that combine payment, fraud and lending data."""
