"""Graph patterns: filters on terms and statements, and the joins that combine them.

A pattern is a DataFrame with one column per variable. Patterns are joined on their shared columns.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import skew
from lacuna.operators.narrowing import bloom_prefilter
from lacuna.sources.tables import Graph
from lacuna.vocabulary import NAME_TYPES, P_COMMON_NAME, P_INSTANCE_OF, P_OF, TERM_TYPES

# One value, several values, or None to match any non-null value.
ValueFilter = str | Sequence[str] | None

# The columns describing a term's entity, language and type. Together with the text, they identify the term.
TERM_KEY_FIELDS = (
    "term_full_entity_id",
    "term_entity_type",
    "term_language",
    "term_type",
)

_TERM_VARIABLES = {
    "term_full_entity_id": "entity",
    "term_language": "language",
    "term_text": "text",
}


def matches_any(column: str, values: ValueFilter) -> Column:
    """Check whether the column exactly matches one of ``values``, or is non-null if ``values`` is None."""
    if values is None:
        return F.col(column).isNotNull()
    return F.col(column).isin([values] if isinstance(values, str) else list(values))


def has_null_key_field() -> Column:
    """Check whether a term row has a null in any of ``TERM_KEY_FIELDS``."""
    return reduce(operator.or_, map(F.isnull, TERM_KEY_FIELDS))


def is_item_term(
    languages: ValueFilter = None, term_types: ValueFilter = TERM_TYPES
) -> Column:
    """Check whether a term row has an item id, non-empty text, and a matching language and term type."""
    return (
        (F.col("term_entity_type") == "item")
        & F.col("term_full_entity_id").isNotNull()
        & (F.col("term_text") != "")
        & matches_any("term_language", languages)
        & matches_any("term_type", term_types)
    )


def item_terms(
    terms: DataFrame,
    languages: ValueFilter = None,
    term_types: ValueFilter = TERM_TYPES,
) -> DataFrame:
    """Return rows matching ``is_item_term`` as ``entity, language, term_type, text``, keeping duplicates.

    Other columns pass through.
    """
    return terms.filter(is_item_term(languages, term_types)).withColumnsRenamed(
        _TERM_VARIABLES
    )


def item_names(
    terms: DataFrame,
    languages: ValueFilter = None,
    term_types: ValueFilter = NAME_TYPES,
) -> DataFrame:
    """Return labels and aliases with a ``name`` column: their text, lowercased to match search normalization."""
    return item_terms(terms, languages, term_types).withColumn("name", F.lower("text"))


def search_weight() -> Column:
    """Build an aggregate for the maximum term ``weight`` in a group, treating null and NaN as zero."""
    return F.max(F.nanvl(F.coalesce("term_weight", F.lit(0.0)), F.lit(0.0))).alias(
        "weight"
    )


def has_property_value(prop: str, value: str | None = None) -> Column:
    """Check whether a statement or qualifier sets ``prop`` to ``value``, or to any non-null value by default."""
    return (F.col("property") == prop) & matches_any("value", value)


def is_common_name(languages: ValueFilter, prop: str = P_COMMON_NAME) -> Column:
    """Check whether a statement has a non-empty common name in one of the given languages."""
    return (
        has_property_value(prop)
        & (F.col("value") != "")
        & matches_any("language", languages)
    )


def stated_values(statements: DataFrame) -> DataFrame:
    """Return best-ranked statements with a value, as a direct lookup would, renaming ``subject`` to ``entity``."""
    best_ranked = statements.filter(F.col("best_rank") & F.col("value").isNotNull())
    return best_ranked.withColumnRenamed("subject", "entity")


def property_values(
    statements: DataFrame, prop: str, output_column: str = "value"
) -> DataFrame:
    """Return ``entity`` and its stated values for ``prop`` as ``output_column``, keeping duplicates."""
    return (
        stated_values(statements)
        .filter(has_property_value(prop))
        .select("entity", F.col("value").alias(output_column))
    )


def property_edges(statements: DataFrame, prop: str) -> DataFrame:
    """Return ``property_values`` as ``source, target`` graph edges."""
    return property_values(statements, prop).toDF("source", "target")


def item_links(statements: DataFrame) -> DataFrame:
    """Return ``entity, property, target`` for every stated link to an item, keeping duplicates."""
    links = stated_values(statements).filter(F.col("value_type") == "item")
    return links.select("entity", "property", F.col("value").alias("target"))


def class_memberships(statements: DataFrame) -> DataFrame:
    """Return distinct ``entity, class_id`` pairs. Membership is direct: subclasses are not traversed."""
    return property_values(statements, P_INSTANCE_OF, "class_id").distinct()


def instances_of(statements: DataFrame, class_id: str) -> DataFrame:
    """Return the distinct direct members of a class as ``entity``.

    The rows are not grouped by ``entity`` alone, so adaptive execution can split a skewed join with them.
    """
    return (
        class_memberships(statements)
        .filter(F.col("class_id") == class_id)
        .select("entity")
    )


def class_size(statements: DataFrame, class_id: str) -> Column:
    """Return the number of direct members of a class as a scalar subquery."""
    return instances_of(statements, class_id).agg(F.count("*")).scalar()


def create_entity_df(spark: SparkSession, ids: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``entity`` row per distinct id."""
    return spark.range(1).select(
        F.explode(F.lit(list(dict.fromkeys(ids))).cast("array<string>")).alias("entity")
    )


def filter_to_entities(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``entity`` is among the distinct ``entities``.

    A Bloom filter drops most non-matching rows at the scan. The rest are deduplicated before the join,
    so a heavily duplicated entity does not skew one task.
    """
    return (
        bloom_prefilter(df, entities, "entity")
        .distinct()
        .join(entities, "entity", "left_semi")
    )


def filter_to_instances(
    df: DataFrame, statements: DataFrame, class_id: str
) -> DataFrame:
    """Apply ``filter_to_entities`` with the direct members of a class."""
    return filter_to_entities(df, instances_of(statements, class_id))


def qualified_statements(statements: DataFrame, qualifiers: DataFrame) -> DataFrame:
    """Return distinct ``statement_id, entity, property, qualifier_property, qualifier_value`` rows.

    Includes statements of every rank and excludes qualifiers without a value. Both sides are
    deduplicated first so that duplicates do not multiply in the join.
    """
    statement_rows = statements.select(
        "statement_id", F.col("subject").alias("entity"), "property"
    )
    qualifier_rows = qualifiers.filter(F.col("value").isNotNull()).select(
        "statement_id",
        F.col("property").alias("qualifier_property"),
        F.col("value").alias("qualifier_value"),
    )
    return statement_rows.distinct().join(qualifier_rows.distinct(), "statement_id")


def qualifier_values(
    statements: DataFrame,
    qualifiers: DataFrame,
    output_column: str = "value",
    *,
    prop: str = P_INSTANCE_OF,
    qualifier: str = P_OF,
) -> DataFrame:
    """Return ``entity`` and the values of a qualifier on any of its ``prop`` statements, keeping duplicates.

    By default, these are the groups of organisms that an item represents.
    """
    qualified = qualified_statements(
        statements.filter(F.col("property") == prop),
        qualifiers.filter(F.col("property") == qualifier),
    )
    return qualified.select("entity", F.col("qualifier_value").alias(output_column))


def matching_statements(
    graph: Graph, prop: str, value: str, qualifier: Sequence[str] | None = None
) -> DataFrame:
    """Return ``statement_id, entity`` for statements of any rank that set ``prop`` to ``value``.

    If ``qualifier`` is given as a (property, value) pair, the same statement must also have that qualifier.
    """
    matched = graph.statements.filter(has_property_value(prop, value)).select(
        "statement_id", F.col("subject").alias("entity")
    )
    if qualifier is None:
        return matched.distinct()
    return matched.distinct().join(
        graph.qualifiers.filter(has_property_value(*qualifier)).distinct(),
        "statement_id",
        "left_semi",
    )


def match(
    df: DataFrame,
    required: Sequence[DataFrame] = (),
    optional: Sequence[DataFrame] = (),
    *,
    prolific: skew.HotKeys,
) -> DataFrame:
    """Join ``df`` to each pattern on their shared columns, which must include ``entity``. Multiple matches fan out.

    Required patterns use an inner join. Optional patterns use a left join that keeps unmatched rows with
    nulls, so apply filters inside the pattern rather than after the match. The ``prolific`` keys, from
    ``find_high_fanout_entities``, are salted across all tasks before they fan out.
    """
    for join_type, patterns in (("inner", required), ("left", optional)):
        for pattern in patterns:
            join_keys = [name for name in pattern.columns if name in df.columns]
            if "entity" not in join_keys:
                raise ValueError(
                    f"Pattern {pattern.columns} shares no entity with {df.columns}"
                )
            df = skew.salted_join(
                df,
                pattern,
                join_keys,
                join_type,
                hot=prolific,
                hot_columns=["entity"],
                fans_out=True,
            )
    return df


def find_high_fanout_entities(facts: DataFrame, fields: Sequence[str]) -> skew.HotKeys:
    """Find entities with a high join fan-out across ``fields`` in materialized ``entity, language, field`` rows."""
    counts = [F.count_if(F.col("field") == name).alias(name) for name in fields]
    per_entity = facts.groupBy("entity", "language").agg(*counts).groupBy("entity")
    fanout_factors = [
        F.greatest(F.max(name), F.lit(1)).cast("double") for name in fields
    ]
    sizes = per_entity.agg(
        reduce(operator.mul, fanout_factors).alias("rows"),
        F.greatest(*fanout_factors).alias("most"),
    )
    # Salting replicates a pattern to every bucket, which only pays off if the other patterns fan it out at least as much.
    high_fanout = sizes.filter(F.col("rows") >= skew.MIN_PARTS * F.col("most"))
    return skew.find_hot_keys_by_size(high_fanout.select(F.xxhash64("entity"), "rows"))
