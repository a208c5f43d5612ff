"""Field completeness study of taxons and commons in a single language."""
