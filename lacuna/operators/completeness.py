"""Completeness metrics over presence flags: tables with one row per item and one boolean column per field.

``labels`` maps each flag column to its display name, in report order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.aggregates import make_struct
from lacuna.functions.numbers import compact_number, format_percent
from lacuna.functions.presence import is_present
from lacuna.functions.text import LIST_SEPARATOR


def build_presence_flags(
    profiles: DataFrame, key: str, source_columns: Mapping[str, str]
) -> DataFrame:
    """Select ``key`` and one flag per entry in ``source_columns``, indicating whether that column is populated."""
    flags = [
        is_present(F.col(source), profiles.schema[source].dataType).alias(flag)
        for flag, source in source_columns.items()
    ]
    return profiles.select(key, *flags)


def unpivot_flags(flags: DataFrame, key: str, labels: Mapping[str, str]) -> DataFrame:
    """Unpivot the flags to one ``key, field, present`` row per item and field."""
    return flags.unpivot(
        key,
        [F.col(flag).alias(label) for flag, label in labels.items()],
        "field",
        "present",
    )


def count_populated_fields(flags: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return one ``position, field, with_value, total`` row per field, even for empty input."""
    field_structs = [
        make_struct(
            position=F.lit(position), field=F.lit(label), with_value=F.count_if(flag)
        )
        for position, (flag, label) in enumerate(labels.items(), start=1)
    ]
    counts = flags.agg(
        F.array(*field_structs).alias("fields"), F.count("*").alias("total")
    )
    return counts.select(F.inline("fields"), "total")


def compute_field_completeness(
    flags: DataFrame, labels: Mapping[str, str], digits: int = 3
) -> DataFrame:
    """Report populated and missing values per field as counts, percentages and abbreviated counts."""
    total = F.col("total")
    with_value = F.col("with_value")
    without_value = total - with_value
    return count_populated_fields(flags, labels).select(
        "field",
        with_value,
        without_value.alias("without_value"),
        total,
        format_percent(with_value, total, digits).alias("with_prop"),
        format_percent(without_value, total, digits).alias("without_prop"),
        compact_number(with_value).alias("with_short"),
        compact_number(without_value).alias("without_short"),
    )


def with_signature(
    flags: DataFrame, labels: Mapping[str, str], present: bool = True
) -> DataFrame:
    """Add ``n_fields`` and ``fields``: the count and concatenated labels of the flags equal to ``present``."""
    matching_labels = [
        F.when(F.col(flag) == present, label) for flag, label in labels.items()
    ]
    n_fields = F.array_size(F.array_compact(F.array(*matching_labels)))
    return flags.withColumns(
        {"n_fields": n_fields, "fields": F.concat_ws(LIST_SEPARATOR, *matching_labels)}
    )


def count_flag_patterns(flags: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``items`` for each distinct combination of flags.

    The result has at most ``2 ** len(columns)`` rows regardless of input size, so an unpartitioned
    window over it is safe.
    """
    return flags.groupBy(*columns).agg(F.count("*").alias("items"))


def total_items() -> Column:
    """Return a window expression that sums ``items`` over an entire table of flag patterns."""
    return F.sum("items").over(Window.partitionBy())


def count_field_combinations(
    flags: DataFrame,
    labels: Mapping[str, str],
    *,
    present: bool = True,
    include_empty: bool = False,
    richest_first: bool = False,
    digits: int = 3,
) -> DataFrame:
    """Count items by their set of populated fields, or of missing fields if ``present=False``.

    Returns ``position, n_fields, fields, items, total, prop``, ranked by descending frequency, or by
    descending field count and then frequency if ``richest_first`` is set. Items with an empty field set
    are excluded from both the rows and ``total`` unless ``include_empty`` is set.
    """
    counts = with_signature(count_flag_patterns(flags, list(labels)), labels, present)
    if not include_empty:
        counts = counts.filter(F.col("n_fields") > 0)
    field_count_order = [F.desc("n_fields")] if richest_first else []
    position = F.row_number().over(
        Window.orderBy(*field_count_order, F.desc("items"), "fields")
    )
    ranked = counts.select(
        position.alias("position"),
        "n_fields",
        "fields",
        "items",
        total_items().alias("total"),
    )
    return ranked.withColumn(
        "prop", format_percent(F.col("items"), F.col("total"), digits)
    )
