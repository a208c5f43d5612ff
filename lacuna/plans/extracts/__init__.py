"""Flat extracts and nested profiles built from the graph."""
