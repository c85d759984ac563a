"""Tests for the tenurebook library."""
