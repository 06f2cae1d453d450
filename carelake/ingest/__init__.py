"""Ingest files from the landing zone into lake tables."""
