"""Extracts and profiles of commons: groups of organisms that are known by one common name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import concat_distinct
from lacuna.functions.text import empty_to_null
from lacuna.operators.facts import DIFFERENT_FROM, GROUP, term_facts, field_value
from lacuna.operators.patterns import (
    instances_of,
    match,
    filter_to_entities,
    find_high_fanout_entities,
)
from lacuna.operators.profiles import labelled_links, linked_profiles
from lacuna.operators.reshaping import union_by_name
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import load_graph
from lacuna.vocabulary import (
    ALIAS,
    COMMONS,
    DESCRIPTION,
    ENGLISH,
    LABEL,
    P_DIFFERENT_FROM,
    P_OF,
)
from lacuna.workspace import materialize, output_path


def commons_flat_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Return one row per commons item and combination of description, group and different-from link.

    Each of these is null if the item has none. Missing labels fall back to the entity id.
    """
    graph = load_graph(spark, data_dir)
    members = instances_of(graph.statements, class_id)
    links = labelled_links(
        graph, members, language, of_qualifier, different_from_property
    )
    facts = materialize(
        union_by_name(
            members,
            filter_to_entities(term_facts(graph.terms, language), members),
            links,
        )
    )
    items = facts.groupBy("entity").agg(
        F.coalesce(F.min(field_value(LABEL)), "entity").alias("item_label"),
        empty_to_null(concat_distinct(field_value(ALIAS))).alias("aliases"),
    )

    def select_field(field: str, *output_names: str) -> DataFrame:
        columns = [
            F.col(column).alias(name)
            for column, name in zip(("value", "value_label"), output_names)
        ]
        return facts.filter(F.col("field") == field).select("entity", *columns)

    groups = select_field(GROUP, "group_item", "group_label")
    different_from = select_field(
        DIFFERENT_FROM, "different_from", "different_from_label"
    )
    high_fanout = find_high_fanout_entities(facts, [DESCRIPTION, GROUP, DIFFERENT_FROM])
    return match(
        items,
        optional=[select_field(DESCRIPTION, DESCRIPTION), groups, different_from],
        prolific=high_fanout,
    ).select(
        F.col("entity").alias("item"),
        "item_label",
        "description",
        "group_item",
        "group_label",
        "different_from",
        "different_from_label",
        "aliases",
    )


def commons_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = COMMONS,
    language: str = ENGLISH,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot with one nested profile per commons item, including its linked items.

    Labels with an id-like prefix are treated as missing. Downstream reports can read the snapshot
    instead of the graph.
    """
    profiles = linked_profiles(
        load_graph(spark, data_dir),
        class_id,
        language,
        of_qualifier,
        different_from_property,
    )
    return write_snapshot(profiles, output_path(spark, output_dir, "commons_profiles"))
