"""Data sources and sinks: topics, folders, tables and scratch storage."""
