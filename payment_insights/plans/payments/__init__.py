"""Payment operations: sender enrichment, success rates, retries, duplicates and wallet ledgers."""
