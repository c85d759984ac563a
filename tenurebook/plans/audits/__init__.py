"""Audits of the records that reports drop, double-count, merge or miss."""
