"""Set intersections and co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.aggregates import sorted_set
from lacuna.operators.skew import salted_join


def entity_patterns(df: DataFrame, column: str) -> DataFrame:
    """Return ``entity, pattern``, where ``pattern`` is the entity's sorted distinct values of ``column``.

    Intended for values from a fixed vocabulary, such as languages or properties, whose cardinality
    bounds the pattern length regardless of how many rows an entity has.
    """
    return df.groupBy("entity").agg(sorted_set(column).alias("pattern"))


def count_patterns(patterns: DataFrame) -> DataFrame:
    """Count entities per pattern, returning ``pattern, entities``.

    Many entities share a pattern, so processing each pattern is much cheaper than processing each entity.
    """
    return patterns.groupBy("pattern").agg(F.count("*").alias("entities"))


def count_cooccurrences(pattern_counts: DataFrame) -> DataFrame:
    """Count the entities that have each pair of values, returning ``first, second, entities``.

    Takes the output of ``count_patterns``. Pairs appear in both orders, and a value paired with itself
    gives its frequency. Each task partially aggregates into a vocabulary-sized matrix before the shuffle.
    """
    pairs = pattern_counts.withColumn("first", F.explode("pattern")).withColumn(
        "second", F.explode("pattern")
    )
    return pairs.groupBy("first", "second").agg(F.sum("entities").alias("entities"))


def find_common_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of sets into one row per ``member`` of their intersection.

    ``pairs`` has ``set_a, set_b, size_a, size_b``, and ``members`` is a materialized table of distinct
    ``set_id, member`` rows.

    Only the smaller set of each pair is expanded and then semi-joined to the larger, so the cost of a
    very large set is bounded by the sizes of the sets it is compared with.
    """
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    smaller_set_id = F.when(a_is_smaller, F.col("set_a")).otherwise(F.col("set_b"))
    larger_set_id = F.when(a_is_smaller, F.col("set_b")).otherwise(F.col("set_a"))
    members = members.select("set_id", "member")
    expanded = salted_join(
        members, pairs.withColumn("set_id", smaller_set_id), ["set_id"]
    )
    intersection = expanded.withColumn("set_id", larger_set_id).join(
        members, ["set_id", "member"], "left_semi"
    )
    return intersection.select(*pairs.columns, "member")
