"""Pipelines that orchestrate multiple jobs."""
