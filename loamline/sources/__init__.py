"""Data sources for readings: the gateway landing directory, its ledger, and named tables."""
