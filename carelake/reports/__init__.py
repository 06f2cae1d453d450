"""Metrics for the demographics dashboard."""
