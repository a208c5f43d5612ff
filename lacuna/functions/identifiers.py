"""Functions for matching and extracting item ids in URIs and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An item id is the letter Q followed by digits.
ITEM_ID_PATTERN = "Q[0-9]+"


def entity_id(address: Column) -> Column:
    """Extract the trailing item id from a URI, or return null if there is none (e.g. a blank node)."""
    return F.regexp_substr(address, F.lit(rf"{ITEM_ID_PATTERN}\z"))


def is_item_id(text: Column) -> Column:
    """Check whether the entire string is an item id."""
    return text.rlike(rf"\A{ITEM_ID_PATTERN}\z")


def starts_with_item_id(label: Column) -> Column:
    """Check whether a label starts with an item id.

    Query services fall back to the id for unlabelled entities, so the study treats such labels as
    missing. This also discards real labels such as "Q10 enzyme".
    """
    return label.rlike(rf"\A{ITEM_ID_PATTERN}")


def null_placeholder_label(label: Column, own_id: Column | None = None) -> Column:
    """Null out labels that start with an item id or, if ``own_id`` is given, only those equal to it."""
    is_placeholder = (
        starts_with_item_id(label) if own_id is None else label.eqNullSafe(own_id)
    )
    return F.when(~is_placeholder, label)
