"""Low-cost summary statistics for a graph that is too large to profile in full every day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.operators.completeness import count_populated_fields
from lacuna.operators.facts import TAXON_FIELDS, taxon_flags
from lacuna.operators.patterns import class_memberships, class_size, item_terms
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import DESCRIPTION, ENGLISH, TAXON
from lacuna.workspace import broadcast_if_small

# A HyperLogLog sketch with 2 ** 14 registers takes 16 kB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

# Use enough hash buckets per frequent text to keep a typical bucket's count well below the threshold.
BUCKETS_PER_FREQUENT_TEXT = 40

PERCENTILES = (50, 90, 99)


def approx_language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and text counts per language and term type, shuffling only HyperLogLog sketches.

    Far fewer distinct texts than items indicates bot-generated terms.
    """
    hashes = {"items": F.xxhash64("entity"), "texts": F.xxhash64("text")}
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_PRECISION)).alias(name)
        for name in hashes
    ]
    terms = item_terms(read_terms(spark, data_dir), term_types=None).withColumns(hashes)
    return terms.groupBy("language", "term_type").agg(
        F.count("*").alias("term_rows"), *estimates
    )


def approx_stock_descriptions(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find descriptions that account for at least ``1 / one_in`` of a language's description rows.

    The first pass counts rows per hash bucket. A frequent text always falls in a frequent bucket, so the
    second pass shuffles only the texts in those few buckets, and its counts are exact.
    """
    bucket = F.pmod(F.xxhash64("text"), F.lit(one_in * BUCKETS_PER_FREQUENT_TEXT))
    descriptions = item_terms(
        read_terms(spark, data_dir), term_types=DESCRIPTION
    ).withColumn("bucket", bucket)
    is_frequent = F.col("count") * one_in >= F.col("total")
    bucket_counts = descriptions.groupBy("language", "bucket").count()
    bucket_counts = bucket_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("language"))
    )
    return (
        descriptions.join(
            broadcast_if_small(bucket_counts.filter(is_frequent).drop("count")),
            ["language", "bucket"],
        )
        .groupBy("language", F.col("text").alias("description"), "total")
        .count()
        .filter(is_frequent)
        .select(
            "language", "description", F.col("count").alias("estimated_rows"), "total"
        )
    )


def approx_terms_per_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of distinct terms per member, for each class.

    Terms are deduplicated by a 64-bit hash to avoid shuffling text. The percentiles are computed from a
    histogram of the counts, which stays small regardless of class size.
    """
    term_counts = (
        item_terms(read_terms(spark, data_dir), term_types=None)
        .groupBy("entity")
        .agg(
            F.count_distinct(F.xxhash64("language", "term_type", "text")).alias("size")
        )
    )
    members = class_memberships(read_statements(spark, data_dir)).join(
        term_counts, "entity", "left"
    )
    class_window = Window.partitionBy("class_id")
    histogram = members.fillna({"size": 0}).groupBy("class_id", "size").count()
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(class_window.orderBy("size")),
            "members": F.sum("count").over(class_window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("members") * percent, F.col("size"))
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return cumulative_counts.groupBy("class_id", "members").agg(*percentiles)


def sampled_taxon_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the share of taxons with each field populated by uniformly sampling a ``fraction`` of them.

    Sampling uses a hash of the taxon ID, so it is deterministic and is applied to every table
    at scan time, before any shuffle.
    """
    statements = read_statements(spark, data_dir)
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("entity", F.lit(seed)), 11) / 2**53
    )
    sample = taxon_flags(
        read_terms(spark, data_dir), statements, class_id, language
    ).filter(normalized_hash < fraction)
    return count_populated_fields(
        sample, {f"has_{field}": field for field in TAXON_FIELDS}
    ).select(
        "field",
        class_size(statements, class_id).alias("taxons"),
        F.col("total").alias("sampled"),
        F.try_divide("with_value", "total").alias("share"),
    )
