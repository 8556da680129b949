"""Column expressions for money, time, score bands and text parsing. None use Python UDFs."""
