"""Deterministic train/test split of entities."""

from pyspark.sql import Column


def is_held_out(entity: Column) -> Column:
    """Return whether the id ends in 0 or 5, which selects the same 20% of entities in every run."""
    return entity.endswith("0") | entity.endswith("5")
