"""Search index contents and findability metrics for each item."""
