"""Column expressions for parsing untrusted text, JSON and timestamps. Malformed input never fails a task."""
