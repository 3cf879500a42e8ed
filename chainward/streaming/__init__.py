"""Structured Streaming jobs that keep the catalog and its derived tables current."""
