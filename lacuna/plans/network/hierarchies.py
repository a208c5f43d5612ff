"""Completeness metrics for the class and taxonomic hierarchies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import make_struct
from lacuna.operators.facts import TAXON_FIELDS, common_name_facts, taxon_flags
from lacuna.operators.hierarchy import (
    find_cycles,
    find_nearest_marked_ancestor,
    sum_over_descendants,
)
from lacuna.operators.labels import with_label_flag
from lacuna.operators.patterns import (
    class_memberships,
    instances_of,
    matches_any,
    property_edges,
    stated_values,
)
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ENGLISH, P_PARENT_TAXON, P_SUBCLASS_OF, TAXON
from lacuna.workspace import materialize

# Id prefixes for the two node types in the class hierarchy.
_CLASS, _MEMBER = "class ", "member "


def class_sizes_with_subclasses(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Count each class's direct members, its members including subclasses, and how many of those have a label.

    The difference shows what an analysis of direct members misses. Cycles and multiple paths do not cause
    double counting.
    """
    statements = read_statements(spark, data_dir)
    memberships = materialize(class_memberships(statements))
    # Single-class members count toward their class node. Others get their own node, prefixed to avoid id collisions.
    node_id = F.when(
        F.count("*") == 1, _make_node_id(_CLASS, F.min("class_id"))
    ).otherwise(_make_node_id(_MEMBER, "entity"))
    members = memberships.groupBy("entity").agg(node_id.alias("node"))
    members = materialize(
        with_label_flag(members, read_terms(spark, data_dir), language)
    )
    weights = members.groupBy("node").agg(
        F.count("*").alias("members"), F.count_if("has_label").alias("labelled")
    )

    subclass_edges = property_edges(statements, P_SUBCLASS_OF).select(
        _make_node_id(_CLASS, "source"), _make_node_id(_CLASS, "target")
    )
    multi_class_members = memberships.join(
        members.filter(F.col("node").startswith(_MEMBER)), "entity"
    )
    edges = subclass_edges.union(
        multi_class_members.select("node", _make_node_id(_CLASS, "class_id"))
    ).toDF("source", "target")
    totals = sum_over_descendants(weights, edges).filter(
        F.col("node").startswith(_CLASS)
    )
    classes = totals.withColumn("class_id", F.substr("node", F.lit(len(_CLASS) + 1)))
    class_sizes = classes.join(
        memberships.groupBy("class_id").count(), "class_id", "left"
    ).fillna({"count": 0})
    return class_sizes.select("class_id", "count", "members", "labelled").toDF(
        "class_id", "direct_members", "all_members", "labelled_members"
    )


def clade_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
) -> DataFrame:
    """Count each ancestor's descendant taxons, and how many of them have each field.

    This shows which clades have poor coverage. Cycles and multiple parents do not cause double
    counting.
    """
    statements = read_statements(spark, data_dir)
    flags = taxon_flags(read_terms(spark, data_dir), statements, class_id, language)
    counts = {
        "descendants": F.lit(1),
        **{f"with_{field}": F.col(f"has_{field}") for field in TAXON_FIELDS},
    }
    weights = flags.select(
        F.col("entity").alias("node"),
        *(expr.cast("bigint").alias(name) for name, expr in counts.items()),
    )
    weights = materialize(weights)
    inclusive_totals = sum_over_descendants(
        weights, property_edges(statements, P_PARENT_TAXON)
    )
    signed_counts = inclusive_totals.union(
        weights.select("node", *(-F.col(name) for name in counts))
    )
    descendant_totals = signed_counts.groupBy(F.col("node").alias("ancestor")).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return descendant_totals.filter(F.col("descendants") > 0)


def nearest_named_ancestor(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
) -> DataFrame:
    """For each taxon without a common name, find the nearest ancestor that has one, if any.

    The ancestor's name is a fallback that tells non-specialists what kind of organism the taxon is.
    """
    statements = read_statements(spark, data_dir)
    common_names = (
        common_name_facts(statements, language)
        .groupBy("entity")
        .agg(F.min("value").alias("common_name"))
    )
    common_names = materialize(common_names)
    nearest = find_nearest_marked_ancestor(
        property_edges(statements, P_PARENT_TAXON),
        common_names.toDF("ancestor", "common_name"),
    )
    unnamed_taxons = instances_of(statements, class_id).join(
        common_names, "entity", "left_anti"
    )
    ancestors = nearest.select(
        F.col("source").alias("entity"), "ancestor", "steps", "common_name"
    )
    return unnamed_taxons.join(ancestors, "entity", "left")


def hierarchy_loops(
    spark: SparkSession,
    data_dir: str,
    *,
    properties: Sequence[str] = (P_SUBCLASS_OF, P_PARENT_TAXON),
) -> DataFrame:
    """List entities that are their own superclass or ancestor. These cycles inflate descendant counts."""
    links = stated_values(read_statements(spark, data_dir)).filter(
        matches_any("property", properties)
    )
    # Include the property in each node id to traverse all hierarchies at once while keeping them disjoint.
    endpoints = [
        make_struct(property=F.col("property"), id=F.col(column))
        for column in ("entity", "value")
    ]
    cycles = find_cycles(links.select(*endpoints).toDF("source", "target"))
    return cycles.select("node.property", "node.id", "loop_id.id", "steps").toDF(
        "property", "entity", "loop_id", "loop_length"
    )


def _make_node_id(prefix: str, entity: Column | str) -> Column:
    return F.concat(F.lit(prefix), entity)
