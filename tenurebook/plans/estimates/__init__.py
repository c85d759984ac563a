"""Estimates from sketches, aggregates and samples, for analyses that don't need every row."""
