"""Completeness metrics computed by transitive graph traversal."""
