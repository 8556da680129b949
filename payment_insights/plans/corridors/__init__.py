"""Cross-border payments, grouped by the home countries of sender and receiver."""
