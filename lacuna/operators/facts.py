"""Entity facts in long format: a single table of ``entity, field, language, value``.

Joining one table per field would shuffle once per field and multiply rows. Unioning the fields and
grouping by entity shuffles only once, and partial aggregation collapses duplicates before that shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.identifiers import starts_with_item_id
from lacuna.operators.patterns import (
    ValueFilter,
    is_common_name,
    item_terms,
    matches_any,
    qualifier_values,
    stated_values,
    has_property_value,
)
from lacuna.operators.reshaping import union_by_name
from lacuna.sources.tables import Graph
from lacuna.vocabulary import (
    LABEL,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_INSTANCE_OF,
    P_OF,
    TERM_TYPES,
    TEXT_VALUE_TYPES,
)

# Fields other than the term types.
MEMBER = "member"
COMMON_NAME = "common_name"
GROUP = "group"
DIFFERENT_FROM = "different_from"

# The fields that the study measures for each class.
TAXON_FIELDS = (*TERM_TYPES, COMMON_NAME)
COMMONS_FIELDS = (*TERM_TYPES, GROUP, DIFFERENT_FROM)


def as_facts(df: DataFrame, field: str) -> DataFrame:
    """Tag every row with the given ``field``."""
    return df.withColumn("field", F.lit(field))


def field_value(field: str) -> Column:
    """Return a fact's value if it belongs to ``field``, otherwise null, so that aggregates skip other fields."""
    return F.when(F.col("field") == field, F.col("value"))


def has(field: str) -> Column:
    """Build a ``has_<field>`` aggregate that is true if the group contains a fact for ``field``."""
    return F.bool_or(F.col("field") == field).alias(f"has_{field}")


def has_all(fields: Sequence[str]) -> Column:
    """Check whether ``has_<field>`` is true for all the given fields."""
    return reduce(operator.and_, (F.col(f"has_{field}") for field in fields))


def count_present_fields(fields: Sequence[str]) -> list[Column]:
    """Build one ``with_<field>`` aggregate per field, counting the rows where ``has_<field>`` is true."""
    return [F.count_if(f"has_{field}").alias(f"with_{field}") for field in fields]


def term_facts(
    terms: DataFrame,
    languages: ValueFilter = None,
    term_types: ValueFilter = TERM_TYPES,
) -> DataFrame:
    """Return item terms as facts, using the term type as the field."""
    return item_terms(terms, languages, term_types).select(
        "entity",
        F.col("term_type").alias("field"),
        "language",
        F.col("text").alias("value"),
    )


def readable_term_facts(terms: DataFrame, languages: ValueFilter = None) -> DataFrame:
    """Return ``term_facts``, excluding labels that start with an item id."""
    return term_facts(terms, languages).filter(
        (F.col("field") != LABEL) | ~starts_with_item_id(F.col("value"))
    )


def statement_facts(
    statements: DataFrame, field_conditions: Mapping[str, Column]
) -> DataFrame:
    """Extract facts in a single scan, assigning each stated value to the first field whose condition it meets."""
    field = F.coalesce(
        *(F.when(condition, name) for name, condition in field_conditions.items())
    )
    language = F.when(field == COMMON_NAME, F.col("language"))
    matched = stated_values(statements).filter(
        reduce(operator.or_, field_conditions.values())
    )
    return matched.select(
        "entity", field.alias("field"), language.alias("language"), "value"
    )


def common_name_facts(
    statements: DataFrame, languages: ValueFilter = None, prop: str = P_COMMON_NAME
) -> DataFrame:
    """Return common name statements as facts."""
    return statement_facts(statements, {COMMON_NAME: is_common_name(languages, prop)})


def member_facts(statements: DataFrame, class_id: str | None = None) -> DataFrame:
    """Return direct membership facts for the given class, or for all classes by default."""
    return statement_facts(
        statements, {MEMBER: has_property_value(P_INSTANCE_OF, class_id)}
    )


def named_member_facts(
    statements: DataFrame, class_id: str, language: str, prop: str = P_COMMON_NAME
) -> DataFrame:
    """Extract ``member_facts`` and ``common_name_facts`` in a single scan."""
    field_conditions = {
        MEMBER: has_property_value(P_INSTANCE_OF, class_id),
        COMMON_NAME: is_common_name(language, prop),
    }
    return statement_facts(statements, field_conditions)


def group_facts(graph: Graph, of_qualifier: str = P_OF) -> DataFrame:
    """Return facts for the groups that entities represent."""
    return as_facts(
        qualifier_values(graph.statements, graph.qualifiers, qualifier=of_qualifier),
        GROUP,
    )


def searchable_facts(
    terms: DataFrame, statements: DataFrame, language: str
) -> DataFrame:
    """Return the text searchable in ``language``: terms and plain-text statement values of any rank.

    Labels of linked items are not included.
    """
    matches_language = F.col("language").isNull() | (F.col("language") == language)
    text_statements = statements.filter(
        matches_any("value_type", TEXT_VALUE_TYPES)
        & (F.col("value") != "")
        & matches_language
    )
    text_facts = as_facts(
        text_statements.select(F.col("subject").alias("entity"), "value"), "statement"
    )
    return union_by_name(term_facts(terms, language), text_facts)


def aggregate_per_member(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate facts by ``entity``, keeping only entities with a membership fact."""
    return (
        facts.groupBy("entity")
        .agg(has(MEMBER), *aggregates)
        .filter("has_member")
        .drop("has_member")
    )


def label_flags(
    terms: DataFrame, statements: DataFrame, class_id: str, language: str
) -> DataFrame:
    """Return each class member with a ``has_label`` flag."""
    return aggregate_per_member(
        union_by_name(
            member_facts(statements, class_id), term_facts(terms, language, LABEL)
        ),
        has(LABEL),
    )


def taxon_flags(
    terms: DataFrame,
    statements: DataFrame,
    class_id: str,
    language: str,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Return each class member with a ``has_<field>`` flag for each of ``TAXON_FIELDS``."""
    stated_facts = named_member_facts(
        statements, class_id, language, common_name_property
    )
    return aggregate_per_member(
        union_by_name(stated_facts, term_facts(terms, language)),
        *map(has, TAXON_FIELDS),
    )


def in_sample() -> Column:
    """Check whether a ``taxon_flags`` row is in the study sample, i.e. has an alias or a common name."""
    return F.col("has_alias") | F.col("has_common_name")


def commons_flags(
    graph: Graph,
    class_id: str,
    language: str,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Return each class member with a ``has_<field>`` flag for each of ``COMMONS_FIELDS``."""
    field_conditions = {
        MEMBER: has_property_value(P_INSTANCE_OF, class_id),
        DIFFERENT_FROM: has_property_value(different_from_property),
    }
    stated_facts = statement_facts(graph.statements, field_conditions)
    facts = union_by_name(
        stated_facts,
        readable_term_facts(graph.terms, language),
        group_facts(graph, of_qualifier),
    )
    return aggregate_per_member(facts, *map(has, COMMONS_FIELDS))
