"""Entity profiles: one row per entity, with values aggregated into sorted, non-null arrays.

Each array must fit in a single row, so facts are filtered to the profiled entities before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.aggregates import (
    concat_distinct,
    make_struct,
    collect_distinct_structs,
    sorted_set,
)
from lacuna.functions.identifiers import entity_id, null_placeholder_label
from lacuna.functions.text import empty_to_null, split_list
from lacuna.operators.facts import (
    COMMON_NAME,
    DIFFERENT_FROM,
    GROUP,
    as_facts,
    common_name_facts,
    group_facts,
    readable_term_facts,
    statement_facts,
    term_facts,
    field_value,
)
from lacuna.operators.labels import preferred_labels, with_label
from lacuna.operators.patterns import (
    instances_of,
    matches_any,
    filter_to_entities,
    has_property_value,
)
from lacuna.operators.reshaping import map_text_columns, union_by_name
from lacuna.sources.tables import Graph
from lacuna.vocabulary import (
    ALIAS,
    DESCRIPTION,
    LABEL,
    NAME_TYPES,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_OF,
)
from lacuna.workspace import materialize

ROLLUP_COLUMNS = ("entity", "term_type", "term_texts", "aliases", "tcns")

# Map each presence flag to its source column, per profile type.
SAMPLE_PROFILE_FLAGS = {
    "has_label": "labels",
    "has_description": "description",
    "has_alias": "aliases",
    "has_common_name": "common_names",
}
EXTRACT_PROFILE_FLAGS = {**SAMPLE_PROFILE_FLAGS, "has_alias": "query_aliases"}
LINKED_PROFILE_FLAGS = {
    "has_label": "label",
    "has_description": "description",
    "has_alias": "aliases",
    "has_group": "groups",
    "has_different_from": "different_from",
}

# Field name for aliases that come from an extract rather than the term table.
_QUERY_ALIAS = "query_alias"


def language_profiles(terms: DataFrame) -> DataFrame:
    """Pivot the term table to wide format: ``entity, language, label, description, aliases``."""
    per_language = term_facts(terms).groupBy("entity", "language")
    return per_language.agg(
        _min_field_value(LABEL),
        _min_field_value(DESCRIPTION),
        _collect_field_values(ALIAS, "aliases"),
    )


def fact_profiles(facts: DataFrame) -> DataFrame:
    """Aggregate facts into one row per entity: ``entity, description, labels, aliases, common_names``."""
    return facts.groupBy("entity").agg(
        _min_field_value(DESCRIPTION),
        _collect_field_values(LABEL, "labels"),
        _collect_field_values(ALIAS, "aliases"),
        _collect_field_values(COMMON_NAME, "common_names"),
    )


def is_sampled() -> Column:
    """Return a predicate for ``fact_profiles`` rows in the study sample: those with an alias or a common name."""
    return F.array_size("aliases") + F.array_size("common_names") > 0


def sample_profiles(
    terms: DataFrame,
    statements: DataFrame,
    class_id: str,
    language: str,
    common_name_property: str = P_COMMON_NAME,
    *,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``fact_profiles`` for the sampled members of a class, optionally restricted to ``ids``."""
    facts = union_by_name(
        common_name_facts(statements, language, common_name_property),
        term_facts(terms, language),
    )
    return fact_profiles(
        filter_to_entities(facts, _get_class_members(statements, class_id, ids))
    ).filter(is_sampled())


def extract_profiles(
    aliases: DataFrame, common_names: DataFrame, terms: DataFrame, language: str
) -> DataFrame:
    """Build a profile for each entity in the alias or common-name extract, enriched with any terms it has.

    The output columns are ``entity, description, labels, term_aliases, query_aliases, common_names``.
    """
    extracted_facts = union_by_name(
        as_facts(aliases.select("entity", F.col("alias").alias("value")), _QUERY_ALIAS),
        as_facts(
            common_names.select("entity", F.col("taxon_common_name").alias("value")),
            COMMON_NAME,
        ),
    )
    entity_terms = filter_to_entities(
        term_facts(terms, language), extracted_facts.select("entity").distinct()
    )
    facts = union_by_name(
        extracted_facts.withColumn("value", empty_to_null(F.col("value"))), entity_terms
    )
    return facts.groupBy("entity").agg(*_extract_profile_columns())


def term_rollup(
    aliases: DataFrame, common_names: DataFrame, terms: DataFrame, language: str
) -> DataFrame:
    """Concatenate distinct values per extracted entity and term type, returning ``ROLLUP_COLUMNS``.

    This is the flat form of ``extract_profiles``, for text exports. An entity without terms keeps
    one row, with a null term type.
    """
    alias_lists = aliases.groupBy("entity").agg(
        concat_distinct("alias").alias("aliases")
    )
    name_lists = common_names.groupBy("entity").agg(
        concat_distinct("taxon_common_name").alias("tcns")
    )
    entities = aliases.select("entity").union(common_names.select("entity")).distinct()
    filtered_terms = terms.filter(
        (F.col("term_language") == language) & (F.col("term_entity_type") == "item")
    )
    term_lists = (
        filter_to_entities(
            filtered_terms.select(
                F.col("term_full_entity_id").alias("entity"), "term_type", "term_text"
            ),
            entities,
        )
        .groupBy("entity", "term_type")
        .agg(concat_distinct("term_text").alias("term_texts"))
    )
    rollup = alias_lists.join(name_lists, "entity", "full").join(
        term_lists, "entity", "left"
    )
    return rollup.fillna({"term_texts": ""}).select(*ROLLUP_COLUMNS)


def rollup_profiles(rollup: DataFrame) -> DataFrame:
    """Aggregate ``ROLLUP_COLUMNS`` rows into the ``extract_profiles`` schema.

    Splitting the concatenated lists also splits any value containing the delimiter. Descriptions are not split.
    """
    term_type = F.col("term_type")
    texts = F.col("term_texts")
    terms = F.when(term_type == DESCRIPTION, F.array(texts)).when(
        term_type.isin(*NAME_TYPES), split_list(texts)
    )
    field_structs = F.array(
        make_struct(field=term_type, values=terms),
        make_struct(field=F.lit(_QUERY_ALIAS), values=split_list(F.col("aliases"))),
        make_struct(field=F.lit(COMMON_NAME), values=split_list(F.col("tcns"))),
    )
    facts = rollup.select("entity", F.inline(field_structs)).withColumn(
        "value", F.explode_outer("values")
    )
    return facts.groupBy("entity").agg(*_extract_profile_columns())


def labelled_links(
    graph: Graph,
    entities: DataFrame,
    language: str,
    of_qualifier: str,
    different_from_property: str,
) -> DataFrame:
    """Return the distinct group and different-from links of ``entities`` as ``entity, field, value, value_label``."""
    different_from = statement_facts(
        graph.statements, {DIFFERENT_FROM: has_property_value(different_from_property)}
    )
    links = materialize(
        filter_to_entities(
            union_by_name(group_facts(graph, of_qualifier), different_from), entities
        )
    )
    labels = preferred_labels(
        graph.terms, [language], wanted=links.select(F.col("value").alias("entity"))
    )
    return with_label(links, "value", labels).select(
        "entity", "field", "value", "value_label"
    )


def linked_profiles(
    graph: Graph,
    class_id: str,
    language: str,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
    *,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``item, label, description, aliases, groups, different_from`` for each member of a class.

    The last two columns are arrays of ``(item, label)`` structs; an unlabelled target falls back to its ID.
    If ``ids`` is given, only those members are included.
    """
    members = _get_class_members(graph.statements, class_id, ids)
    member_terms = filter_to_entities(
        readable_term_facts(graph.terms, language), members
    )
    facts = union_by_name(
        members,
        member_terms,
        labelled_links(graph, members, language, of_qualifier, different_from_property),
    )
    return facts.groupBy(F.col("entity").alias("item")).agg(*_linked_profile_columns())


def binding_profiles(bindings: DataFrame) -> DataFrame:
    """Aggregate a flat query service response into the ``linked_profiles`` schema.

    The response has one row per item, group and different-from link, with URIs for IDs and empty
    strings for unbound values. Conflicts between an item's rows resolve to the minimum string.
    """
    normalized = map_text_columns(bindings, empty_to_null).withColumn(
        "item", entity_id(F.col("item"))
    )

    def make_field_struct(
        name: str, values: Column, label: Column | None = None
    ) -> Column:
        return make_struct(
            field=F.lit(name), values=values, value_label=F.lit(label).cast("string")
        )

    field_structs = F.array(
        make_field_struct(LABEL, F.array(null_placeholder_label(F.col("item_label")))),
        make_field_struct(DESCRIPTION, F.array("item_desc")),
        make_field_struct(ALIAS, split_list(F.col("aliases"))),
        make_field_struct(
            GROUP, F.array(entity_id(F.col("group_item"))), F.col("group_label")
        ),
        make_field_struct(
            DIFFERENT_FROM,
            F.array(entity_id(F.col("different_from"))),
            F.col("different_from_label"),
        ),
    )
    facts = (
        normalized.filter(F.col("item").isNotNull())
        .select("item", F.inline(field_structs))
        .withColumn("value", F.explode("values"))
        .groupBy("item", "field", "value")
        .agg(F.min("value_label").alias("value_label"))
    )
    return facts.groupBy("item").agg(*_linked_profile_columns())


def _get_class_members(
    statements: DataFrame, class_id: str, ids: Sequence[str] | None
) -> DataFrame:
    return instances_of(statements, class_id).filter(matches_any("entity", ids))


def _extract_profile_columns() -> list[Column]:
    return [
        _min_field_value(DESCRIPTION),
        _collect_field_values(LABEL, "labels"),
        _collect_field_values(ALIAS, "term_aliases"),
        _collect_field_values(_QUERY_ALIAS, "query_aliases"),
        _collect_field_values(COMMON_NAME, "common_names"),
    ]


def _linked_profile_columns() -> list[Column]:
    return [
        _min_field_value(LABEL),
        _min_field_value(DESCRIPTION),
        _collect_field_values(ALIAS, "aliases"),
        _collect_field_links(GROUP, "groups"),
        _collect_field_links(DIFFERENT_FROM, "different_from"),
    ]


def _min_field_value(field: str) -> Column:
    return F.min(field_value(field)).alias(field)


def _collect_field_values(field: str, output_column: str) -> Column:
    return sorted_set(field_value(field)).alias(output_column)


def _collect_field_links(field: str, output_column: str) -> Column:
    return collect_distinct_structs(
        item=field_value(field), label=F.col("value_label")
    ).alias(output_column)
