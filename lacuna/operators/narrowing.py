"""Prefilter join inputs to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the key count. The false positive rate is about 5%
# at 20 million keys and approaches 100% from 200 million keys on.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, column: str, *, exploded: bool = False
) -> DataFrame:
    """Keep rows whose ``column`` value is in ``keys``, plus some false positives, using a broadcast Bloom filter.

    Inputs small enough to broadcast are not worth filtering and are returned unchanged. Spark estimates the
    size of ``exploded`` rows from their size before the explode, so these are always filtered.
    """
    if not exploded and _is_broadcastable(rows):
        return rows

    def word_index() -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS))

    def bit_mask() -> Column:
        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, F.hash(column, F.lit(seed)))
            for seed in range(_BITS_PER_KEY)
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = keys.groupBy(word_index().alias("_word")).agg(
        F.bit_or(bit_mask()).alias("_bits")
    )
    might_contain = (word_index() == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask()) == bit_mask()
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _is_broadcastable(rows: DataFrame) -> bool:
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
