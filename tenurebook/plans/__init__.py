"""Reports and jobs that run against a data directory, grouped by subject area."""
