"""Data quality checks and reports: tests, contracts, keys, diffs, freshness, profiles, audits."""
