"""Data quality checks, audits and profiling."""
