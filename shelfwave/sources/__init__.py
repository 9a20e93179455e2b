"""Data sources and sinks: files, catalog tables and the shared scratch directory."""
