"""Ingest the term table, delivered files and saved exports into typed tables."""
