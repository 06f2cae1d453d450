"""Lake table maintenance: incremental updates, compaction and privacy jobs."""
