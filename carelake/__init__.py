"""Patient-record ingestion, quality checks and analytics on Apache Spark."""

__version__ = "0.1.0"
