"""Minimum prefix length of a name at which autocomplete suggests its item.

Names with a common prefix are adjacent when sorted. The sorted names are therefore split into blocks, and
each block's prefixes are ranked within one task. Only prefixes of a block's first and last name can cross
block boundaries, so the top-ranked items for those prefixes are shared across blocks beforehand.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.text import common_prefix_length
from lacuna.operators.ordering import with_blocks
from lacuna.operators.patterns import item_names, search_weight
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import salted_join
from lacuna.plans.search.competition import MAX_SUGGESTIONS
from lacuna.sources.tables import read_terms
from lacuna.workspace import materialize

# Tuning only; neither affects results. Sized so that each task can sort its prefixes in memory.
NAMES_PER_BLOCK, NAMES_PER_TASK = 8_192, 100_000

# Longer prefixes are keyed by their 64-character SHA-256 digest, which cannot collide with an unhashed prefix.
_MAX_UNHASHED_PREFIX_LENGTH = 63


def autocomplete_reach(
    spark: SparkSession, data_dir: str, *, shown: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each name's minimum prefix lengths, in code points, for its item to be suggested and to rank first.

    Autocomplete matches the prefix against lowercased names in the same language. Exact matches rank first,
    then higher weights, then smaller ids. A length is null if even the full name is not enough, which
    identifies items that autocomplete fails to surface.
    """
    names = (
        item_names(read_terms(spark, data_dir))
        .groupBy("entity", "language", "name")
        .agg(search_weight())
    )
    names = materialize(names)
    item_weights = names.groupBy("entity", "language").agg(
        F.max("weight").alias("weight")
    )
    weighted_names = salted_join(
        names.drop("weight"), item_weights, ["entity", "language"]
    )
    blocks = with_blocks(
        weighted_names, ["language", "name", "entity"], NAMES_PER_BLOCK
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(blocks.count() / NAMES_PER_TASK)
    )

    top_items = _get_top_items_for_boundary_prefixes(
        blocks.repartition(num_partitions, "block"), shown
    )
    prefixes = _expand_prefixes_until_unique(
        union_by_name(blocks, top_items).repartition(num_partitions, "block")
    )
    is_exact_match = F.max("is_whole").over(
        Window.partitionBy("prefix", "block", "language", "entity")
    )
    ranked = prefixes.withColumn("is_whole", is_exact_match).withColumn(
        "place", _place("prefix", "block", "language")
    )
    prefix_length = F.col("typed")
    rank = F.col("place")
    suggestions = ranked.filter(
        prefix_length.isNotNull() & ((rank <= shown) | F.isnotnull("name"))
    )
    min_prefix_lengths = suggestions.groupBy(
        "row_id", "block", "entity", "language"
    ).agg(
        F.max("name").alias("name"),
        F.min(F.when(rank <= shown, prefix_length)).alias("typed_to_show"),
        F.min(F.when(rank <= min(shown, 1), prefix_length)).alias("typed_to_lead"),
    )
    return min_prefix_lengths.drop("row_id", "block")


def _get_top_items_for_boundary_prefixes(names: DataFrame, shown: int) -> DataFrame:
    """Return, per ``block``, the global top ``shown`` items for each ``prefix`` of its first and last name."""
    block_window = Window.partitionBy("block", "language")
    name = F.col("name")
    prefix_length = F.col("typed")
    with_bounds = names.withColumns(
        {
            "first": F.min(name).over(block_window),
            "last": F.max(name).over(block_window),
        }
    )
    common_length = F.greatest(
        *(common_prefix_length(name, F.col(bound)) for bound in ("first", "last"))
    )
    prefixes = with_bounds.withColumn(
        "typed", F.explode(F.sequence(F.lit(0), common_length))
    ).filter(prefix_length > 0)
    prefixes = prefixes.withColumns(
        {
            "prefix": _prefix_key(prefix_length),
            "is_whole": prefix_length == F.length(name),
        }
    )
    local_top_items = materialize(
        _get_top_suggestions(prefixes, shown, "prefix", "block", "language")
    )
    boundary_prefixes = local_top_items.select("prefix", "block", "language").distinct()
    return boundary_prefixes.join(
        _get_top_suggestions(local_top_items, shown, "prefix", "language"),
        ["prefix", "language"],
    )


def _expand_prefixes_until_unique(rows: DataFrame) -> DataFrame:
    """Explode each name into prefixes up to its shortest unique one. Longer prefixes give the same suggestions.

    Only the first prefix keeps ``name``. Rows without a name are already prefixes and pass through with null ``typed``.
    """
    name = F.col("name")
    prefix_length = F.col("typed")
    name_length = F.length("name")
    name_window = Window.partitionBy("block", "language").orderBy(name)
    rows = rows.withColumns(
        {
            "before": F.lag(name).over(name_window),
            "after": F.lead(name).over(name_window),
        }
    )

    def get_unique_prefix_length(other: Column) -> Column:
        return F.when(other.isNull(), name_length).when(
            other != name, common_prefix_length(name, other) + 1
        )

    rows = rows.withColumn(
        "apart",
        F.greatest(
            get_unique_prefix_length(F.col("before")),
            get_unique_prefix_length(F.col("after")),
        ),
    )
    rows = rows.withColumn(
        "apart", F.max("apart").over(Window.partitionBy("block", "language", "name"))
    )
    prefixes = rows.withColumn(
        "typed",
        F.explode_outer(F.sequence(F.lit(1), F.least(F.col("apart"), name_length))),
    )
    return prefixes.drop("before", "after", "apart").withColumns(
        {
            "prefix": F.coalesce("prefix", _prefix_key(prefix_length)),
            "is_whole": F.coalesce("is_whole", prefix_length == name_length),
            "name": F.when(prefix_length == 1, name),
        }
    )


def _get_top_suggestions(prefixes: DataFrame, shown: int, *keys: str) -> DataFrame:
    items = prefixes.groupBy(*keys, "entity", "weight").agg(
        F.max("is_whole").alias("is_whole")
    )
    # Spark applies the rank limit to each partition before the shuffle, so a hot prefix does not overload one task.
    return (
        items.withColumn("place", _place(*keys))
        .filter(F.col("place") <= shown)
        .drop("place")
    )


def _place(*keys: str) -> Column:
    return F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(
            F.desc("is_whole"), F.desc("weight"), "entity"
        )
    )


def _prefix_key(prefix_length: Column) -> Column:
    prefix = F.left("name", prefix_length)
    return F.when(prefix_length <= _MAX_UNHASHED_PREFIX_LENGTH, prefix).otherwise(
        F.sha2(prefix, 256)
    )
