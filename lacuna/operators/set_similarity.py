"""Exact all-pairs Jaccard similarity join using prefix filtering.

When members are sorted by ascending frequency, two similar sets must share a member in their prefixes.
Joining only on those prefixes keeps frequent members from generating candidate pairs (Xiao, Wang, Lin
and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are stored as one row per
member throughout and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.ordering import with_group_row_numbers
from lacuna.operators.sets import find_common_members
from lacuna.operators.skew import salted_join, with_group_size
from lacuna.workspace import materialize


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``set_a, set_b, shared, jaccard`` for pairs with a Jaccard similarity of at least ``threshold``.

    ``members`` has the columns ``set_id, member``; duplicate rows count once. Sets with fewer than
    ``min_size`` members are excluded. ``set_a`` is the smaller ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    ranked = materialize(_rank_by_rarity(members, min_jaccard, min_size))
    overlaps = (
        find_common_members(_find_candidate_pairs(ranked, min_jaccard), ranked)
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
    )
    overlap = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return overlaps.filter(
        _meets_jaccard_threshold(overlap, size_a, size_b, min_jaccard)
    ).select(
        F.least("set_a", "set_b").alias("set_a"),
        F.greatest("set_a", "set_b").alias("set_b"),
        overlap,
        (overlap / (size_a + size_b - overlap)).alias("jaccard"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_jaccard: Fraction
) -> Column:
    """Return whether sets with the given sizes and overlap have a similarity of at least ``min_jaccard``."""
    return (
        overlap * min_jaccard.denominator
        >= (size_a + size_b - overlap) * min_jaccard.numerator
    )


def _rank_by_rarity(
    members: DataFrame, min_jaccard: Fraction, min_size: int
) -> DataFrame:
    """Rank each set's members by frequency, returning ``set_id, member, size, remaining``.

    ``remaining`` counts the current member and all more frequent ones. Members that occur in only one
    set cannot add to an overlap, and a set with too many of them cannot reach the threshold. Pruning
    both removes most of the data.
    """
    members = materialize(members.select("set_id", "member").distinct())
    shared_members = materialize(
        with_group_size(members, ["member"], "holders", at_least=2)
    )
    size = F.col("size")
    max_overlap = F.col("most_shared")
    sizes = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(size >= min_size)
    )
    overlap_bounds = shared_members.groupBy("set_id").agg(
        F.count("*").alias("most_shared")
    )
    candidate_sets = (
        sizes.join(overlap_bounds, "set_id")
        .filter(_meets_jaccard_threshold(max_overlap, size, max_overlap, min_jaccard))
        .drop("most_shared")
    )
    frequency_desc = [F.desc("holders"), F.desc("member")]
    ranked = with_group_row_numbers(
        salted_join(shared_members, candidate_sets, ["set_id"]),
        ["set_id"],
        frequency_desc,
    )
    return ranked.select(
        "set_id", "member", "size", F.col("set_id_place").alias("remaining")
    )


def _find_candidate_pairs(ranked: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the set pairs that pass the prefix and positional filters, with ``size_a <= size_b``."""
    size = F.col("size")
    remaining = F.col("remaining")
    smaller_set_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, size, size, min_jaccard)
    )
    larger_set_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, size, remaining, min_jaccard)
    )
    prefix_matches = salted_join(
        larger_set_prefixes.toDF("set_b", "member", "size_b", "remaining_b"),
        smaller_set_prefixes.toDF("set_a", "member", "size_a", "remaining_a"),
        ["member"],
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.least("remaining_a", "remaining_b"), size_a, size_b, min_jaccard
    )
    return (
        prefix_matches.filter(is_ordered & can_meet_threshold)
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
