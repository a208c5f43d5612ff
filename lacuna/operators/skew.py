"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes a side just aggregated by the join key, which is the usual case here: one label per link
target, one count per word. These joins therefore salt their hot keys explicitly.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are split into salt buckets of at most roughly this size.
ROWS_PER_PART = 10_000

# Salt buckets are hash-partitioned, so a key needs enough of them to stay spread out despite collisions.
MIN_PARTS, MAX_PARTS = 32, 8_192

# Sampling this many rows per bucket estimates a key's row count to within about 10%.
COUNTED_ROWS_PER_PART = 200

# Any key beyond this limit accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Maps a salt bucket count to the hashes of the keys split into that many buckets.
HotKeys = Mapping[int, Sequence[int]]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Run a small Spark job to find the keys with too many rows for one task.

    Hot keys only affect partitioning. Missing or overestimating one does not change the results,
    so it is enough to count a sample, or a cheaper table with a similar key distribution.
    """
    fraction = min(1.0, COUNTED_ROWS_PER_PART / ROWS_PER_PART)
    sample = rows.select(*keys).sample(fraction, seed=0)
    return find_hot_keys_by_size(
        sample.groupBy(F.xxhash64(*keys)).agg(F.count("*") / fraction)
    )


def find_hot_keys_by_size(sizes: DataFrame) -> HotKeys:
    """Find hot keys from a two-column DataFrame: each key's ``xxhash64`` and its expected row count."""
    num_buckets = F.ceil(F.least(F.col("rows") / ROWS_PER_PART, F.lit(MAX_PARTS)))
    sizes = sizes.toDF("key", "rows").select("key", num_buckets.alias("parts"))
    hot_keys = defaultdict(list)
    for key_hash, required_buckets in (
        sizes.filter(F.col("parts") > 1).orderBy(F.desc("parts")).take(MAX_HOT_KEYS)
    ):
        next_power_of_two = 1 << (required_buckets - 1).bit_length()
        hot_keys[min(max(next_power_of_two, MIN_PARTS), MAX_PARTS)].append(key_hash)
    return hot_keys


def salt_buckets_per_key(hot: HotKeys, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
    return F.coalesce(
        *(
            F.when(F.xxhash64(*keys).isin(*hashes), count)
            for count, hashes in hot.items()
        ),
        F.lit(1),
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    hot_columns: Sequence[str] | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Return the equivalent of ``rows.join(other, keys, how)``, salting the hot keys of ``rows``.

    The salt is a hash of the row's content, so it is deterministic across task retries. Matching rows
    in ``other`` are replicated to every salt bucket. Exact duplicates get the same salt, so deduplicate
    or aggregate them first. If ``hot`` is omitted, ``rows`` is read twice and should be materialized.
    ``hot_columns`` names the columns used to compute ``hot``, if only a subset of ``keys``. Set
    ``fans_out`` when small inputs produce a large result, to stop Spark from coalescing their partitions.
    """
    keys = list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted {how} join would repeat the unmatched rows of the other side"
        )
    if rows.select(keys).dtypes != other.select(keys).dtypes:
        raise ValueError(
            f"The keys {keys} must have the same types on both sides to hash alike"
        )
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(other, keys, how)
    num_buckets = salt_buckets_per_key(hot, hot_columns or keys)
    salted = rows.withColumn("_part", F.pmod(F.hash(*rows.columns), num_buckets))
    replicated = other.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if fans_out:
        salted = salted.repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *keys,
            "_part",
        )
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def with_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    *aggregates: Column,
    at_least: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each row's group size as column ``name``, along with any other group ``aggregates``.

    Uses ``salted_join`` because a window would send each whole group to a single task. Groups with
    fewer than ``at_least`` rows, or with a null key, are dropped.
    """
    group_stats = rows.groupBy(*keys).agg(F.count("*").alias(name), *aggregates)
    return salted_join(rows, group_stats.filter(F.col(name) >= at_least), keys, hot=hot)
