"""Data sources and sinks: event files, topics, tables and the store."""
