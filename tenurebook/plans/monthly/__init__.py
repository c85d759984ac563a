"""Outputs published for each reporting month, and the month-end job that writes them."""
