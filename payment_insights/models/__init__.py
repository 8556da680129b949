"""MLlib counterparts of the rule-based jobs, trained on historical data to score later data."""
