"""Aggregate functions that collect values in a deterministic order, regardless of partitioning.

Use them only when the list itself is the output, since each group's list must fit in one row. The set-based
aggregates deduplicate before the shuffle, so a heavily repeated value costs only one element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lacuna.functions.text import LIST_SEPARATOR


def make_struct(**fields: Column) -> Column:
    """Build a struct column, using the keyword names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def sorted_set(value: Column | str) -> Column:
    """Collect distinct non-null values, sorted by code point. Return an empty array if there are none."""
    return F.sort_array(F.collect_set(value))


def concat_distinct(value: Column | str) -> Column:
    """Join the ``sorted_set`` values into one string, which is empty if there are no values."""
    return F.array_join(sorted_set(value), LIST_SEPARATOR)


def collect_ordered(value: Column, sort_key: Column) -> Column:
    """Collect all values in ascending ``sort_key`` order, keeping duplicates and nulls."""
    return F.sort_array(F.collect_list(make_struct(order=sort_key, value=value)))[
        "value"
    ]


def collect_distinct_structs(**fields: Column) -> Column:
    """Collect distinct structs of ``fields`` in sorted order, skipping rows whose first field is null."""
    record_id = next(iter(fields.values()))
    return sorted_set(F.when(record_id.isNotNull(), make_struct(**fields)))
