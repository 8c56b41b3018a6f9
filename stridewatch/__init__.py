"""Batch and streaming Spark jobs for balance tests, fall-risk scores and customer records."""

__version__ = "0.1.0"
