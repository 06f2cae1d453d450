"""Structured Streaming jobs. Each stores its tables and checkpoint under one directory and resumes from there."""
