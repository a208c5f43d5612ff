"""Detection of ambiguous and near-duplicate items and names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.components import neighbours, to_undirected_edges
from lacuna.operators.edit_distance import (
    find_one_edit_candidates,
    find_one_edit_pairs,
    filter_to_candidates,
)
from lacuna.operators.patterns import (
    item_names,
    item_terms,
    match,
    find_high_fanout_entities,
    property_edges,
)
from lacuna.operators.set_similarity import find_similar_sets
from lacuna.operators.sets import find_common_members
from lacuna.operators.skew import HotKeys, find_hot_keys, salted_join, with_group_size
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import DESCRIPTION, ENGLISH, LABEL, P_DIFFERENT_FROM, SPANISH
from lacuna.workspace import broadcast_if_small, materialize

# Key columns for an item in one language, and for a text that multiple items can share.
_ITEM = ["entity", "language"]
_TEXT = ["language", "term_type", "text"]


def label_description_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that share both a label and a description with another item in the same language.

    Texts unique to one item are dropped first. To limit join fan-out, items that still have many labels and
    descriptions only generate the pairs where both texts are shared with the same other item.
    """
    terms = item_terms(
        read_terms(spark, data_dir), term_types=(LABEL, DESCRIPTION)
    ).select("entity", *_TEXT)
    hot_texts = find_hot_keys(terms, _TEXT)
    texts = materialize(
        with_group_size(terms.distinct(), _TEXT, "holders", at_least=2, hot=hot_texts)
    )
    is_label = F.col("term_type") == LABEL
    is_self_join_cheaper = F.sum("holders") < F.count_if(is_label) * F.count_if(
        ~is_label
    )
    self_join_items = broadcast_if_small(
        texts.groupBy(*_ITEM)
        .agg(is_self_join_cheaper.alias("is_rich"))
        .filter("is_rich")
    )

    high_fanout_keys = find_high_fanout_entities(
        texts.withColumnRenamed("term_type", "field"), [LABEL, DESCRIPTION]
    )
    pairs = _join_labels_to_descriptions(
        texts.drop("holders").join(self_join_items, _ITEM, "left_anti"),
        high_fanout_keys,
    )
    if not self_join_items.isEmpty():
        other_texts = texts.select(F.col("entity").alias("partner"), *_TEXT)
        shared_texts = salted_join(
            other_texts,
            texts.drop("holders").join(self_join_items, _ITEM, "left_semi"),
            _TEXT,
            hot=hot_texts,
        )
        shared_texts = materialize(
            shared_texts.filter(F.col("entity") != F.col("partner"))
        )
        pairs = pairs.union(
            _join_labels_to_descriptions(shared_texts, high_fanout_keys).distinct()
        )
    first_entity = F.min("entity").alias("first_entity")
    return with_group_size(
        materialize(pairs),
        ["language", LABEL, DESCRIPTION],
        "items",
        first_entity,
        at_least=2,
    )


def _join_labels_to_descriptions(texts: DataFrame, prolific: HotKeys) -> DataFrame:
    """Join labels to descriptions, using all other columns as the join key."""
    labels, descriptions = (
        texts.filter(F.col("term_type") == term_type)
        .drop("term_type")
        .withColumnRenamed("text", term_type)
        for term_type in (LABEL, DESCRIPTION)
    )
    return match(labels, required=[descriptions], prolific=prolific).select(
        *_ITEM, LABEL, DESCRIPTION
    )


def unlinked_homonyms(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """List the items that share a label, ignoring case, with others they have no different-from link to.

    The count of linked homonyms is subtracted from the total, which avoids generating all homonym pairs.
    """
    names = item_names(read_terms(spark, data_dir), language, LABEL).select(
        "entity", "name"
    )
    hot_names = find_hot_keys(names, ["name"])
    homonyms = materialize(
        with_group_size(names.distinct(), ["name"], "items", at_least=2, hot=hot_names)
    )

    edges = property_edges(read_statements(spark, data_dir), P_DIFFERENT_FROM)
    hot_nodes = find_hot_keys(neighbours(edges), ["node"])
    name_counts = homonyms.groupBy("entity").count()
    links = to_undirected_edges(edges).toDF("set_a", "set_b")
    for side in "ab":
        links = salted_join(
            links,
            name_counts.toDF(f"set_{side}", f"size_{side}"),
            [f"set_{side}"],
            hot=hot_nodes,
        )
    linked_counts = (
        find_common_members(
            links, homonyms.withColumnsRenamed({"entity": "set_id", "name": "member"})
        )
        .select(
            F.explode(F.array("set_a", "set_b")).alias("entity"),
            F.col("member").alias("name"),
        )
        .groupBy("entity", "name")
        .count()
    )
    homonym_count = F.col("items") - 1
    unlinked_count = homonym_count - F.coalesce("count", F.lit(0))
    return (
        homonyms.join(linked_counts, ["entity", "name"], "left")
        .select(
            "entity",
            "name",
            homonym_count.alias("namesakes"),
            unlinked_count.alias("unlinked"),
        )
        .filter(F.col("unlinked") > 0)
    )


def one_way_different_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the different-from links that have no reverse link, with the likely reason.

    The reason is "superseded" if the reverse statement exists but is not best rank, "unknown_target" if
    the target has no statements at all, and "missing" otherwise.
    """
    statements = read_statements(spark, data_dir)
    all_links = statements.filter(
        (F.col("property") == P_DIFFERENT_FROM) & F.col("value").isNotNull()
    )
    distinct_links = all_links.groupBy("subject", F.col("value").alias("target")).agg(
        F.bool_or("best_rank").alias("current")
    )
    reverse_links = distinct_links.toDF("target", "subject", "returned")
    current_links = distinct_links.filter("current")
    one_way_links = current_links.join(
        reverse_links, ["subject", "target"], "left"
    ).filter(~F.col("returned").eqNullSafe(True))
    known_targets = (
        statements.select(F.col("subject").alias("target"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    reason = (
        F.when(~F.col("returned"), "superseded")
        .when(F.col("known"), "missing")
        .otherwise("unknown_target")
    )
    enriched_links = salted_join(
        one_way_links,
        known_targets,
        ["target"],
        "left",
        hot=find_hot_keys(all_links, ["value"]),
    )
    return enriched_links.select("subject", "target", reason.alias("reason"))


def near_name_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = (ENGLISH, SPANISH),
    min_length: int = 5,
) -> DataFrame:
    """Find same-language name pairs with an edit distance of one, and count the items with each name.

    Search ranks exact matches first, so a singular and its plural can return different items.
    ``items_both`` counts the items that have both spellings.
    """
    names = item_names(read_terms(spark, data_dir), languages).filter(
        F.length("name") >= min_length
    )
    terms = materialize(names.select("language", "name", "entity", "term_row_id"))
    # Only deduplicate and count items for names that have a candidate match.
    candidates = materialize(
        find_one_edit_candidates(
            materialize(terms.select("language", "name").distinct())
        )
    )
    candidate_items = materialize(
        filter_to_candidates(terms, candidates)
        .select("language", "name", "entity")
        .distinct()
    )
    item_counts = materialize(
        candidate_items.groupBy("language", "name").agg(F.count("*").alias("size"))
    )
    set_id = F.struct("language", "name").alias("set_id")
    pairs = materialize(
        find_one_edit_pairs(item_counts.withColumn("set", set_id), candidates)
    )
    overlap_counts = (
        find_common_members(
            pairs, candidate_items.select(set_id, F.col("entity").alias("member"))
        )
        .groupBy("language", "name_a", "name_b")
        .count()
    )
    return pairs.join(overlap_counts, ["language", "name_a", "name_b"], "left").select(
        "language",
        "name_a",
        "name_b",
        F.col("size_a").alias("items_a"),
        F.col("size_b").alias("items_b"),
        F.coalesce("count", F.lit(0)).alias("items_both"),
    )


def similar_item_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7, min_names: int = 4
) -> DataFrame:
    """Find likely duplicate items by the Jaccard similarity of their names.

    Each (language, name) pair is shuffled as a 64-bit hash. The search is exhaustive: it finds every
    item pair with a similarity of at least ``threshold``.
    """
    names = item_names(read_terms(spark, data_dir))
    members = names.select(
        F.col("entity").alias("set_id"), F.xxhash64("language", "name").alias("member")
    )
    return find_similar_sets(members, threshold, min_names).toDF(
        "entity_a", "entity_b", "shared", "jaccard"
    )
