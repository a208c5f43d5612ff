"""Find all name pairs at edit distance 1 without an all-pairs comparison.

Two names differ by an insertion if deleting a character from one gives the other, and by a substitution
if deleting the same position from both gives the same text. Candidate pairs can therefore be found with
an equi-join on hashes of single-character deletion variants (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007).

A single edit also leaves either the first or the second half of a name unchanged. Names are therefore
partitioned by their halves, deletion variants of the remainder are generated after the shuffle, and
only variants shared with another name reach the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.gathering import (
    PARTITION_COLUMNS,
    drop_uniform_groups,
    repartition_with_salt,
)
from lacuna.operators.skew import salted_join

# Deletions are generated within blocks of this many characters. The text around a block is hashed once
# per block rather than once per deletion, which keeps names with thousands of characters cheap.
BLOCK_LENGTH = 64


def find_one_edit_pairs(
    names: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Find pairs of distinct ``language, name`` rows whose names differ by exactly one code point.

    Returns ``language`` and two copies of every other column, suffixed ``_a`` for the smaller name and
    ``_b`` for the larger. ``names`` is read several times, so it should be materialized. Pass
    ``candidates`` to reuse an existing result of ``find_one_edit_candidates``.
    """
    candidates = find_one_edit_candidates(names) if candidates is None else candidates
    names_with_id = names.withColumn("name_id", _name_id())

    def with_suffix(suffix: str) -> DataFrame:
        return names_with_id.toDF(
            *(f"{column}_{suffix}" for column in names_with_id.columns)
        )

    # Verify candidates against the actual names so that hash collisions cannot cause false positives.
    is_match = (
        (F.col("language_a") == F.col("language_b"))
        & (F.col("name_a") < F.col("name_b"))
        & (F.levenshtein("name_a", "name_b", 1) == 1)
    )
    pairs = (
        candidates.join(with_suffix("a"), "name_id_a")
        .join(with_suffix("b"), "name_id_b")
        .filter(is_match)
    )
    return pairs.withColumnRenamed("language_a", "language").drop(
        "language_b", "name_id_a", "name_id_b"
    )


def find_one_edit_candidates(names: DataFrame) -> DataFrame:
    """Return candidate pairs with matching deletion variants as ``name_id_a, name_id_b``, in both orders.

    ``names`` must be a materialized table of distinct ``language, name`` rows.
    """
    variants = drop_uniform_groups(
        _build_deletion_variants(_build_remainders(names)), "name_id", by=["variant"]
    ).drop(*PARTITION_COLUMNS)
    is_substitution = (F.col("a.gap") == F.col("b.gap")) & (
        F.col("a.name_id") < F.col("b.name_id")
    )
    is_insertion = (F.col("a.gap") > F.col("b.gap")) & (F.col("b.gap") == 0)
    # Both sides reuse one shuffle. The planner cannot estimate the variants per name and might broadcast without the hint.
    matches = (
        variants.alias("a")
        .join(variants.alias("b").hint("merge"), "variant")
        .filter(is_substitution | is_insertion)
    )
    both_orders = F.stack(
        F.lit(2), "a.name_id", "b.name_id", "b.name_id", "a.name_id"
    ).alias("name_id_a", "name_id_b")
    return matches.select(both_orders).distinct()


def filter_to_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter a materialized ``df`` to rows whose ``language, name`` is in a ``find_one_edit_candidates`` pair."""
    candidate_ids = candidates.select(F.col("name_id_a").alias("name_id")).distinct()
    return salted_join(
        df.withColumn("name_id", _name_id()), candidate_ids, ["name_id"], "left_semi"
    ).drop("name_id")


def _name_id() -> Column:
    return F.xxhash64("language", "name")


def _half_lengths(length: Column) -> list[Column]:
    """Return the lengths of both halves of a name. The second is negative because it counts from the end."""
    prefix_length = F.floor(length / 2).cast("int")
    return [prefix_length, prefix_length - length]


def _build_remainders(names: DataFrame) -> DataFrame:
    """Split names into a half and its remainder, returning ``name_id, rest, can_shorten`` partitioned by half.

    Both names in a pair must use the split offsets of the longer one. Each name is therefore also split as if
    it were one character longer. This third split only matches longer names and needs no deletions.
    """
    length, offset = F.length("name"), F.col("cut")
    own_offsets = _half_lengths(length)
    offsets = F.array_distinct(F.array(*own_offsets, *_half_lengths(length + 1)))
    half = F.when(offset >= 0, F.left("name", offset)).otherwise(
        F.right("name", -offset)
    )
    remainder = F.when(offset >= 0, F.substr("name", offset + 1)).otherwise(
        F.left("name", length + offset)
    )
    halves = names.select("language", "name", F.explode(offsets).alias("cut"))
    remainders = repartition_with_salt(
        halves, ["language", "cut", half], fans_out=True
    ).select(
        *PARTITION_COLUMNS,
        _name_id().alias("name_id"),
        remainder.alias("rest"),
        offset.isin(*own_offsets).alias("can_shorten"),
    )
    return drop_uniform_groups(remainders, "name_id")


def _build_deletion_variants(remainders: DataFrame) -> DataFrame:
    """Return ``name_id, variant, gap``, hashing each name without the ``gap``-th character of a remainder block.

    Gap 0 represents the unmodified name. Blocks with a deletion start out one character longer than
    unmodified blocks, so their boundaries align. The partitioning by half is preserved.
    """
    start = F.col("start")
    is_shortened = F.col("shortened")
    gap = F.col("gap")
    width = is_shortened.cast("int") + BLOCK_LENGTH
    prefix = F.left("rest", start - 1)
    suffix = F.substr("rest", start + width)
    key_column, _ = PARTITION_COLUMNS
    blocks = (
        remainders.withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("rest") + 1, F.lit(BLOCK_LENGTH))),
        )
        .withColumn("shortened", F.explode(F.lit([False, True])))
        .filter(~is_shortened | F.col("can_shorten"))
        .select(
            *PARTITION_COLUMNS,
            "name_id",
            "shortened",
            F.xxhash64(key_column, prefix, suffix).alias("surroundings"),
            F.substr("rest", start, width).alias("block"),
        )
    )
    gaps = F.when(~is_shortened, F.lit([0])).when(
        F.col("block") != "", F.sequence(F.lit(1), F.length("block"))
    )
    block_variant = F.concat(F.left("block", gap - 1), F.substr("block", gap + 1))
    deletions = blocks.withColumn("gap", F.explode(gaps))
    return deletions.select(
        *PARTITION_COLUMNS,
        "name_id",
        F.xxhash64("surroundings", block_variant).alias("variant"),
        "gap",
    )
