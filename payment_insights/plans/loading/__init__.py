"""Data ingestion: import validation and merging, table audits and storage layout."""
