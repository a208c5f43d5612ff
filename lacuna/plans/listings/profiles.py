"""Listings of taxons and commons. Ids are sorted lexicographically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.markup import (
    escape_html,
    format_label_with_link,
    fill_null_with_dash,
    records_markup,
    value_or_list,
)
from lacuna.operators.ordering import with_position
from lacuna.operators.profiles import linked_profiles, sample_profiles
from lacuna.operators.reshaping import map_text_columns
from lacuna.sources.tables import load_graph, read_statements, read_terms
from lacuna.vocabulary import (
    COMMONS,
    ENGLISH,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_OF,
    TAXON,
)


def taxon_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    ids: Sequence[str] | None = None,
    escape: bool = False,
) -> DataFrame:
    """Return one display row per sampled taxon, numbered by descending id.

    The rows show the values behind the completeness metrics, with a dash for missing values.
    If ``ids`` is given, only those entities are listed.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    profiles = sample_profiles(
        terms, statements, class_id, language, common_name_property, ids=ids
    )
    return format_taxon_profiles(
        map_text_columns(profiles, escape_html) if escape else profiles
    )


def commons_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
    ids: Sequence[str] | None = None,
    escape: bool = False,
) -> DataFrame:
    """Return one display row per commons item, with tables of its links, numbered by descending id.

    The rows show the values behind the completeness metrics, with a dash for missing values.
    If ``ids`` is given, only those entities are listed.
    """
    graph = load_graph(spark, data_dir)
    profiles = linked_profiles(
        graph, class_id, language, of_qualifier, different_from_property, ids=ids
    )
    return format_commons_profiles(
        map_text_columns(profiles, escape_html) if escape else profiles
    )


def format_taxon_profiles(profiles: DataFrame) -> DataFrame:
    """Format any subset of taxon profiles, whether newly computed or read from a snapshot."""
    return with_position(profiles, [F.desc("entity")]).select(
        "position",
        "entity",
        format_label_with_link(
            fill_null_with_dash(F.get("labels", 0)), F.col("entity")
        ).alias("item_shown"),
        fill_null_with_dash(F.col("description")).alias("description"),
        value_or_list(F.col("aliases")).alias("aliases"),
        value_or_list(F.col("common_names")).alias("common_names"),
    )


def format_commons_profiles(profiles: DataFrame) -> DataFrame:
    """Format any subset of commons profiles, whether newly computed or read from a snapshot."""
    return with_position(profiles, [F.desc("item")]).select(
        "position",
        "item",
        format_label_with_link(F.col("label"), F.col("item")).alias("item_shown"),
        fill_null_with_dash(F.col("description")).alias("description"),
        value_or_list(F.col("aliases")).alias("aliases"),
        records_markup(F.col("groups")).alias("groups"),
        records_markup(F.col("different_from")).alias("different_from"),
    )
