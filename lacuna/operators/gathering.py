"""Filter to the few groups that have multiple distinct values, using a single shuffle.

When most groups contain one row, partial aggregation saves nothing, and each further aggregation or join
reshuffles every row. These operators shuffle once and drop uniform groups before any downstream shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.operators.skew import find_hot_keys, salt_buckets_per_key

# The partitioning columns added by ``repartition_with_salt``: the key hash and the salt bucket.
PARTITION_COLUMNS = ("_key", "_part")


def repartition_with_salt(
    df: DataFrame, keys: Sequence[Column | str], *, fans_out: bool = False
) -> DataFrame:
    """Repartition by key, salting hot keys, and add ``PARTITION_COLUMNS``.

    Unsalted keys use bucket 0. Hot keys are spread over buckets from 1 up by a hash of all columns, so include
    a row id if rows may be duplicated. ``df`` is read twice, first to detect hot keys. Set ``fans_out`` if the
    rows will multiply after the shuffle, to prevent Spark from coalescing their partitions.
    """
    key_hash = F.xxhash64(*keys)
    num_buckets = salt_buckets_per_key(
        find_hot_keys(df.select(key_hash.alias("_key")), ["_key"]), ["_key"]
    )
    salt = F.pmod(F.hash(*df.columns), num_buckets) + (num_buckets > 1).cast("int")
    salted = df.withColumn("_key", key_hash).withColumn("_part", salt)
    partition_args = (
        [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
        if fans_out
        else []
    )
    # Hashes do not compress, so recomputing the key hash is cheaper than shuffling it.
    return salted.repartition(*partition_args, key_hash, "_part").withColumn(
        "_key", key_hash
    )


def drop_uniform_groups(
    partitioned: DataFrame, column: str, *, by: Sequence[str] = ()
) -> DataFrame:
    """Drop keys with fewer than two distinct non-null values in ``column``, without a shuffle.

    Expects the output of ``repartition_with_salt``. ``by`` adds grouping columns within each key. Hot keys span
    multiple tasks, so their rows are always kept and the caller must still aggregate or join the result.
    """
    window = Window.partitionBy(*by, *PARTITION_COLUMNS)
    has_multiple_values = F.min(column).over(window) != F.max(column).over(window)
    return (
        partitioned.withColumn("_stays", has_multiple_values | (F.col("_part") > 0))
        .filter("_stays")
        .drop("_stays")
    )
