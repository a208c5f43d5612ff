"""Coverage analysis across all languages, classes and properties, with work lists for filling the gaps."""
