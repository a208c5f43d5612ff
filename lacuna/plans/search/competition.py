"""Name collisions between items. Names are labels and aliases, compared in lower case."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.gathering import drop_uniform_groups, repartition_with_salt
from lacuna.operators.ordering import with_group_row_numbers
from lacuna.operators.patterns import item_names, search_weight
from lacuna.sources.tables import read_terms
from lacuna.vocabulary import ENGLISH, LABEL

# The number of suggestions that a search box shows.
MAX_SUGGESTIONS = 10


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names shared by multiple items in one language, and count how many use each as their label.

    Only one of these items can rank first in a search for the name.
    """
    names = item_names(read_terms(spark, data_dir))
    partitioned_names = repartition_with_salt(
        names.select("language", "name", "entity", _is_label(), "term_row_id"),
        ["language", "name"],
    )
    return (
        drop_uniform_groups(partitioned_names, "entity")
        .groupBy("language", "name", "entity")
        .agg(F.bool_or("is_label").alias("is_label"))
        .groupBy("language", "name")
        .agg(
            F.count("*").alias("items"),
            F.count_if("is_label").alias("as_label"),
            F.count_if(~F.col("is_label")).alias("only_as_alias"),
            F.min("entity").alias("first_entity"),
        )
        .filter(F.col("items") > 1)
    )


def own_label_rank(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Rank each item, by search weight and then id, among all items that have its label as a name.

    An item outside the top ten is not suggested even when the query is its exact label.
    """
    grouped_names = item_names(read_terms(spark, data_dir), language).groupBy(
        "name", "entity"
    )
    is_label = F.bool_or(_is_label()).alias("is_label")
    ranked = with_group_row_numbers(
        grouped_names.agg(search_weight(), is_label),
        ["name"],
        [F.desc("weight"), "entity"],
    )
    return ranked.filter("is_label").select(
        "entity",
        "name",
        (F.col("name_rows") - 1).alias("rivals"),
        F.col("name_place").alias("place"),
        (F.col("name_place") <= MAX_SUGGESTIONS).alias("in_top_ten"),
    )


def _is_label() -> Column:
    return (F.col("term_type") == LABEL).alias("is_label")
