"""Report inputs across all months, and data quality checks on incoming feeds."""
