"""Display rows for reports: one cell of text or HTML per column.

Text is not HTML-escaped by default. Set ``escape`` before publishing a listing built from a graph that
others can edit.
"""
