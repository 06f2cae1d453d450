"""Analytical models over the raw tables."""
