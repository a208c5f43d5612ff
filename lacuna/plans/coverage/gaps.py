"""Work lists for editors: missing terms, and existing graph values that could fill them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.facts import (
    COMMON_NAME,
    common_name_facts,
    has,
    named_member_facts,
    aggregate_per_member,
    readable_term_facts,
    term_facts,
    field_value,
)
from lacuna.operators.labels import labelled_entities
from lacuna.operators.ordering import with_rank_by_count
from lacuna.operators.patterns import (
    instances_of,
    item_links,
    item_terms,
    filter_to_instances,
    qualifier_values,
)
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import find_hot_keys, salted_join
from lacuna.sources.tables import load_graph, read_statements, read_terms
from lacuna.vocabulary import COMMONS, DESCRIPTION, ENGLISH, LABEL, NAME_TYPES, TAXON
from lacuna.workspace import broadcast_if_small, materialize


def english_label_gaps(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """List labelled items that have no label in ``language``, each with a source label to translate.

    ``donor_language`` is the item's label language that covers the most items overall, since it is
    the most likely to be understood.
    """
    terms = read_terms(spark, data_dir)
    language_counts = (
        term_facts(terms, term_types=LABEL)
        .groupBy("language")
        .agg(F.count_distinct("entity").alias("reach"))
    )
    is_label = F.col("field") == LABEL
    items = (
        term_facts(terms, term_types=[LABEL, DESCRIPTION])
        .filter(is_label | (F.col("language") == language))
        .join(broadcast_if_small(language_counts), "language", "left")
        .groupBy("entity")
        .agg(
            F.collect_set(F.when(is_label, F.col("language"))).alias("languages"),
            F.min(
                F.when(is_label, F.struct(-F.col("reach"), "language", "value"))
            ).alias("donor"),
            has(DESCRIPTION),
        )
    )
    return items.filter(
        F.col("donor").isNotNull() & ~F.array_contains("languages", language)
    ).select(
        "entity",
        F.size("languages").alias("n_languages"),
        F.col("donor.language").alias("donor_language"),
        F.col("donor.value").alias("donor_label"),
        "has_description",
    )


def unlabelled_link_targets(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Rank unlabelled entities by the number of items that link to them, in statements or as a group.

    Linking items display the raw ID of an unlabelled target, so labelling a top-ranked one fixes many pages.
    """
    terms, statements, qualifiers = load_graph(spark, data_dir)
    targets = (
        union_by_name(
            item_links(statements), qualifier_values(statements, qualifiers, "target")
        )
        .groupBy("target")
        .agg(F.count_distinct("entity").alias("linking_items"))
        .join(labelled_entities(terms, language).toDF("target"), "target", "left_anti")
    )
    return with_rank_by_count(materialize(targets), "linking_items", "priority")


def common_names_missing_from_terms(
    spark: SparkSession, data_dir: str, *, class_id: str = TAXON
) -> DataFrame:
    """List common names that match no label or alias of their taxon in the same language, ignoring case.

    Search suggestions use only labels and aliases, so each row is a candidate for a new alias, or for
    a label where ``has_label`` is false.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    common_names = common_name_facts(statements)
    unmatched = (
        union_by_name(common_names, term_facts(terms, term_types=NAME_TYPES))
        .groupBy("entity", "language", F.lower("value").alias("name_key"))
        .agg(
            F.min(field_value(COMMON_NAME)).alias("common_name"),
            F.bool_or(F.col("field") != COMMON_NAME).alias("is_term"),
        )
        .filter(~F.col("is_term"))
        .drop("is_term")
    )
    labelled = item_terms(terms, term_types=LABEL).select(
        "entity", "language", F.lit(True).alias("has_label")
    )
    unmatched_taxon_names = unmatched.join(
        instances_of(statements, class_id), "entity", "left_semi"
    )
    join_keys = ["entity", "language"]
    flagged = salted_join(
        unmatched_taxon_names,
        labelled.distinct(),
        join_keys,
        "left",
        hot=find_hot_keys(common_names, join_keys),
    )
    return flagged.fillna({"has_label": False})


def taxon_names_via_commons(
    spark: SparkSession,
    data_dir: str,
    *,
    taxon_class: str = TAXON,
    commons_class: str = COMMONS,
    language: str = ENGLISH,
) -> DataFrame:
    """Suggest names for each taxon from the labels of the commons items that refer to it.

    Names the taxon already has are excluded. ``best_name`` is the candidate used by the most commons items.
    """
    terms, statements, qualifiers = load_graph(spark, data_dir)
    common_names = common_name_facts(statements, language)
    taxon_links = qualifier_values(statements, qualifiers, "taxon")
    taxon_links = materialize(
        filter_to_instances(taxon_links, statements, commons_class)
    )
    taxon = F.col("taxon").alias("entity")

    labels = (
        readable_term_facts(terms, language)
        .filter(F.col("field") == LABEL)
        .select("entity", "value")
    )
    existing_names = union_by_name(
        term_facts(terms, language, NAME_TYPES), common_names
    ).select("entity", "value")
    suggestions = (
        taxon_links.join(labels.distinct(), "entity")
        .groupBy(taxon, "value")
        .count()
        .join(existing_names.distinct(), ["entity", "value"], "left_anti")
        .groupBy("entity")
        .agg(
            F.count("*").alias("offered_names"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("best_name"),
        )
    )
    taxon_facts = named_member_facts(statements, taxon_class, language)
    taxons = aggregate_per_member(taxon_facts, has(COMMON_NAME))
    link_counts = taxon_links.groupBy(taxon).agg(F.count("*").alias("commons_items"))
    return (
        link_counts.join(suggestions, "entity", "left")
        .fillna({"offered_names": 0})
        .join(taxons, "entity")
    )
