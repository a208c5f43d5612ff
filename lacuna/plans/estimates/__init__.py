"""Summary statistics that minimize shuffle volume through sketching, bucketing or sampling."""
