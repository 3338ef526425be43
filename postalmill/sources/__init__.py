"""Data sources and sinks: input directories, persisted tables and databases."""
