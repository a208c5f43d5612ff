"""The change feed of the term table, and completeness over time."""
