"""Sources and sinks: raw tables, CSV exports, bundle files and lake tables."""
