"""Readers for the raw feeds, CSV exports and daily order drop files."""
