"""Workforce reports on hiring, ramp-up, inactivity, transfers and attrition."""
