"""Structured Streaming ingestion of daily order drop files."""
