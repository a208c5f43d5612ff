"""Human-readable views of all entities, regardless of class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators.labels import preferred_labels, with_label
from lacuna.operators.patterns import item_links
from lacuna.operators.profiles import language_profiles
from lacuna.operators.skew import find_hot_keys
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ENGLISH, SPANISH


def multilingual_term_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item and language, with its label, description and list of aliases.

    Each row is the localized view of the item. If there are multiple labels or descriptions, the
    lexicographically smallest is kept.
    """
    return language_profiles(read_terms(spark, data_dir))


def resolved_link_labels(
    spark: SparkSession, data_dir: str, *, languages: Sequence[str] = (SPANISH, ENGLISH)
) -> DataFrame:
    """Add subject and target labels to every item link, trying ``languages`` in order and then the id.

    Each link appears exactly once, even if its target has multiple labels or does not exist.
    """
    raw_links = item_links(read_statements(spark, data_dir)).withColumnRenamed(
        "entity", "subject"
    )
    labels = preferred_labels(read_terms(spark, data_dir), languages)
    links = raw_links.distinct()
    for join_key in ("subject", "target"):
        links = with_label(
            links, join_key, labels, hot=find_hot_keys(raw_links, [join_key])
        )
    return links
