"""Data quality checks for duplicate, conflicting, stale or ambiguous values."""
