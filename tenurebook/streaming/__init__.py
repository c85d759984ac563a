"""Streaming jobs that process feed files incrementally as they arrive.

A deal may be booked months late and must still be counted, so watermarks cannot expire state.
These jobs store state in monthly tables instead, and each batch reads only the affected months.
"""
