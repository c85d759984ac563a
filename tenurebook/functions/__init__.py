"""Column expressions that implement the business rules. Nothing here reads or shuffles data."""
