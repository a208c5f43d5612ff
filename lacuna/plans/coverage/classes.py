"""Completeness metrics for all classes and properties. An entity is counted in each of its direct classes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.facts import count_present_fields, has, has_all, term_facts
from lacuna.operators.patterns import (
    class_memberships,
    property_values,
    qualified_statements,
    stated_values,
)
from lacuna.operators.skew import find_hot_keys, salted_join, with_group_size
from lacuna.sources.tables import read_qualifiers, read_statements, read_terms
from lacuna.vocabulary import P_INSTANCE_OF, TERM_TYPES
from lacuna.workspace import materialize


def completeness_by_class_and_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with a label, a description, an alias and all three, per class and language.

    This reveals gaps without having to select a class first. A class has no row for a language
    in which none of its members has a term.
    """
    flags = (
        term_facts(read_terms(spark, data_dir))
        .groupBy("entity", "language")
        .agg(*map(has, TERM_TYPES))
    )
    counts = [
        *count_present_fields(TERM_TYPES),
        F.count_if(has_all(TERM_TYPES)).alias("with_all"),
    ]
    per_class = _aggregate_per_class(
        flags, read_statements(spark, data_dir), "language", *counts
    )
    return per_class.withColumn("label_share", F.col("with_label") / F.col("members"))


def property_coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each class's members that have a value for each property.

    If most members have a property, its absence from the rest probably indicates missing data.
    """
    statements = read_statements(spark, data_dir)
    per_class = _aggregate_per_class(
        _get_entity_properties(statements),
        statements,
        "property",
        F.count("*").alias("with_property"),
    )
    return per_class.withColumn("share", F.col("with_property") / F.col("members"))


def relative_item_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each class member's property completeness from 0 to 1, relative to its peers.

    There is no list of required properties, so each property is weighted by the number of members
    that have it (Balaraman, Razniewski and Nutt, "Recoin", 2018). The score is null in a class
    whose members have no property other than class membership.
    """
    statements = read_statements(spark, data_dir)
    memberships = class_memberships(statements)
    member_properties = materialize(
        _get_entity_properties(statements).join(memberships, "entity")
    )
    weights = (
        with_group_size(member_properties, ["class_id", "property"], "peers")
        .groupBy("entity", "class_id")
        .agg(F.count("*").alias("n_properties"), F.sum("peers").alias("weight"))
    )
    members = memberships.join(weights, ["entity", "class_id"], "left").fillna(0)
    total_weights = member_properties.groupBy("class_id").agg(
        F.count("*").alias("full_weight")
    )
    hot_class_keys = find_hot_keys(
        property_values(statements, P_INSTANCE_OF), ["value"]
    )
    return salted_join(
        members, total_weights, ["class_id"], "left", hot=hot_class_keys
    ).select(
        "entity",
        "class_id",
        "n_properties",
        (F.col("weight") / F.col("full_weight")).alias("score"),
    )


def qualifier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each property's statements, of any rank, that have each qualifier.

    Statements that lack their usual qualifier are missed by queries that filter on it.
    """
    statements = read_statements(spark, data_dir)
    totals = statements.groupBy("property").agg(
        F.count_distinct("statement_id").alias("statements")
    )
    counts = (
        qualified_statements(statements, read_qualifiers(spark, data_dir))
        .groupBy("property", "qualifier_property")
        .agg(
            F.count_distinct("statement_id").alias("qualified"),
            F.count_distinct("entity").alias("subjects"),
            F.count_distinct("qualifier_value").alias("distinct_values"),
        )
    )
    share = (F.col("qualified") / F.col("statements")).alias("share")
    return counts.join(totals, "property").select(
        "property",
        "qualifier_property",
        "statements",
        "qualified",
        share,
        "subjects",
        "distinct_values",
    )


def _get_entity_properties(statements: DataFrame) -> DataFrame:
    non_membership_values = stated_values(statements).filter(
        F.col("property") != P_INSTANCE_OF
    )
    return non_membership_values.select("entity", "property").distinct()


def _aggregate_per_class(
    df: DataFrame, statements: DataFrame, group_column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by class and ``group_column``, adding the class size as ``members``.

    ``df`` must have one row per ``entity`` and ``group_column``. The class is only used as a join key
    after aggregation, so large classes do not cause skew.
    """
    memberships = class_memberships(statements)
    class_sizes = memberships.groupBy("class_id").agg(F.count("*").alias("members"))
    counts = (
        df.join(memberships, "entity")
        .groupBy("class_id", group_column)
        .agg(*aggregates)
    )
    return counts.join(class_sizes, "class_id").select(
        "class_id", group_column, "members", *counts.columns[2:]
    )
