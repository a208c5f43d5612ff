"""Completeness metrics for commons items, computed over the whole class."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.numbers import format_percent
from lacuna.functions.text import recode
from lacuna.operators.completeness import (
    count_field_combinations,
    count_populated_fields,
    with_signature,
)
from lacuna.operators.facts import commons_flags
from lacuna.sources.tables import load_graph
from lacuna.vocabulary import COMMONS, ENGLISH, P_DIFFERENT_FROM, P_OF

# Report sections in display order, each mapping flag columns to display names.
SECTIONS = {
    "Indexed for search as text": {
        "has_label": "label",
        "has_description": "description",
        "has_alias": "alias(es)",
    },
    "Indexed for search as statement_keywords": {
        "has_group": 'at least one "of" qualifier',
        "has_different_from": 'at least one "different from" statement',
    },
}
COMMONS_FIELD_NAMES = {
    flag: name for fields in SECTIONS.values() for flag, name in fields.items()
}


def compute_coverage_by_section(flags: DataFrame) -> DataFrame:
    """Compute field coverage from commons flags as ``position, section, field, with_value, total, prop``."""
    section_by_field = {
        name: section
        for section, fields in SECTIONS.items()
        for name in fields.values()
    }
    return count_populated_fields(flags, COMMONS_FIELD_NAMES).select(
        "position",
        recode(F.col("field"), section_by_field).alias("section"),
        "field",
        "with_value",
        "total",
        format_percent(F.col("with_value"), F.col("total"), 1).alias("prop"),
    )


def summarize_flag_combinations(flags: DataFrame) -> DataFrame:
    """Count commons items per flag combination, ranked by descending field count, and add section sizes."""
    section_size = F.count("*").over(Window.partitionBy("n_fields")).cast("int")
    return count_field_combinations(
        flags, COMMONS_FIELD_NAMES, richest_first=True, digits=2
    ).select(
        "position",
        "n_fields",
        section_size.alias("section_size"),
        "fields",
        "items",
        "total",
        "prop",
    )


def commons_presence_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Return the five presence flags and the populated field count for each commons item.

    The other commons metrics aggregate these flags. A label with an ID-like prefix is treated as
    missing.
    """
    flags = commons_flags(
        load_graph(spark, data_dir),
        class_id,
        language,
        of_qualifier,
        different_from_property,
    )
    return (
        with_signature(flags, COMMONS_FIELD_NAMES)
        .drop("fields")
        .withColumnRenamed("entity", "item")
    )


def commons_field_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Compute field coverage for commons items, grouped by how each field is indexed for search.

    Text fields support free-text search, while statement keywords only support search by ID.
    """
    flags = commons_flags(
        load_graph(spark, data_dir),
        class_id,
        language,
        of_qualifier,
        different_from_property,
    )
    return compute_coverage_by_section(flags)


def commons_combinations_by_richness(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Count commons items by combination of populated fields, in sections of descending field count.

    Items with more fields are easier to find. Items with no populated fields are excluded.
    """
    flags = commons_flags(
        load_graph(spark, data_dir),
        class_id,
        language,
        of_qualifier,
        different_from_property,
    )
    return summarize_flag_combinations(flags)
