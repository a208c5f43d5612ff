"""Completeness metrics per language. Codes are matched exactly, so en-gb and EN are distinct from en."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.operators.facts import (
    TAXON_FIELDS,
    as_facts,
    common_name_facts,
    count_present_fields,
    has,
    has_all,
    member_facts,
    aggregate_per_member,
    readable_term_facts,
    term_facts,
)
from lacuna.operators.hierarchy import shortest_paths
from lacuna.operators.labels import label_languages
from lacuna.operators.patterns import (
    class_memberships,
    class_size,
    instances_of,
    matches_any,
    filter_to_instances,
    property_values,
    qualifier_values,
)
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.sets import count_cooccurrences, count_patterns
from lacuna.operators.skew import find_hot_keys, salted_join
from lacuna.sources.tables import load_graph, read_statements, read_table, read_terms
from lacuna.vocabulary import COMMONS, LABEL, P_SCIENTIFIC_NAME, TAXON, TERM_TYPES
from lacuna.workspace import broadcast_if_small, materialize


def taxon_completeness_by_language(
    spark: SparkSession, data_dir: str, *, class_id: str = TAXON
) -> DataFrame:
    """Count taxons with each field, any field and all fields populated, per language.

    English has the best coverage, so its figures alone overstate the graph's completeness.
    """
    statements = read_statements(spark, data_dir)
    facts = union_by_name(
        term_facts(read_terms(spark, data_dir)), common_name_facts(statements)
    )
    counts = (
        facts.groupBy("entity", "language")
        .agg(*map(has, TAXON_FIELDS))
        .join(instances_of(statements, class_id), "entity", "left_semi")
        .groupBy("language")
        .agg(
            *count_present_fields(TAXON_FIELDS),
            F.count("*").alias("with_any"),
            F.count_if(has_all(TAXON_FIELDS)).alias("with_all"),
        )
    )
    return counts.join(_read_languages(spark, data_dir), "language", "left").select(
        "language",
        "language_name",
        class_size(statements, class_id).alias("taxons"),
        *counts.columns[1:],
    )


def commons_completeness_by_language(
    spark: SparkSession, data_dir: str, *, class_id: str = COMMONS
) -> DataFrame:
    """Count commons items that have terms or refer to a labelled group, per known language.

    Items counted in ``only_group_labelled`` can be recognised in that language, but not found by name.
    Labels that start like an ID are ignored.
    """
    terms, statements, qualifiers = load_graph(spark, data_dir)
    term_fields = readable_term_facts(terms).drop("value")
    labelled = term_fields.filter(F.col("field") == LABEL).select(
        F.col("entity").alias("group"), "language"
    )
    groups = filter_to_instances(
        qualifier_values(statements, qualifiers, "group"), statements, class_id
    )
    hot_keys = find_hot_keys(qualifiers, ["value"])
    labelled_group_facts = as_facts(
        salted_join(groups, labelled.distinct(), ["group"], hot=hot_keys),
        "labelled_group",
    )
    fields = [*TERM_TYPES, "labelled_group"]
    has_only_group_label = F.col("has_labelled_group") & ~F.col("has_label")
    counts = (
        union_by_name(
            filter_to_instances(term_fields, statements, class_id), labelled_group_facts
        )
        .groupBy("entity", "language")
        .agg(*map(has, fields))
        .groupBy("language")
        .agg(
            *count_present_fields(fields),
            F.count_if(has_only_group_label).alias("only_group_labelled"),
        )
    )
    languages = _read_languages(spark, data_dir).select(
        "language", class_size(statements, class_id).alias("commons")
    )
    return languages.join(counts, "language", "left").fillna(0)


def label_language_histogram(
    spark: SparkSession, data_dir: str, *, class_ids: Sequence[str] = (TAXON, COMMONS)
) -> DataFrame:
    """Count each class's members by their number of label languages, including zero.

    An average would hide the skew: a few items are labelled in many languages and most in very few.
    """
    members = class_memberships(read_statements(spark, data_dir)).filter(
        matches_any("class_id", class_ids)
    )
    language_counts = label_languages(read_terms(spark, data_dir)).select(
        "entity", F.size("pattern").alias("n_languages")
    )
    histogram = (
        members.join(language_counts, "entity", "left")
        .fillna({"n_languages": 0})
        .groupBy("class_id", "n_languages")
        .agg(F.count("*").alias("items"))
    )
    class_window = Window.partitionBy("class_id")
    cumulative_items = F.sum("items").over(class_window.orderBy(F.desc("n_languages")))
    share = cumulative_items / F.sum("items").over(class_window)
    return histogram.withColumns(
        {"items_at_least": cumulative_items, "share_at_least": share}
    )


def language_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of label languages, count the items labelled in both and in only the first.

    ``only_source`` is the number of labels that could be added by translating from the source to the target.
    """
    cooccurrences = materialize(
        count_cooccurrences(
            count_patterns(label_languages(read_terms(spark, data_dir)))
        )
    )
    # Add a zero-count pattern of all languages to include the pairs that never co-occur.
    all_languages = cooccurrences.agg(
        F.collect_set("first").alias("pattern"), F.lit(0).alias("entities")
    )
    pair_counts = (
        union_by_name(cooccurrences, count_cooccurrences(all_languages))
        .groupBy("first", "second")
        .agg(F.sum("entities").alias("both"))
    )
    overlap = F.col("both")
    is_diagonal = F.col("first") == F.col("second")

    def count_labelled_items(language_column: str) -> Column:
        return F.max(F.when(is_diagonal, overlap)).over(
            Window.partitionBy(language_column)
        )

    with_totals = pair_counts.withColumns(
        {
            "in_first": count_labelled_items("first"),
            "in_second": count_labelled_items("second"),
        }
    )
    return with_totals.filter(~is_diagonal).select(
        F.col("first").alias("source_language"),
        F.col("second").alias("target_language"),
        overlap.alias("in_both"),
        (F.col("in_first") - overlap).alias("only_source"),
        (overlap / (F.col("in_first") + F.col("in_second") - overlap)).alias("jaccard"),
    )


def scientific_name_labels(
    spark: SparkSession, data_dir: str, *, class_id: str = TAXON
) -> DataFrame:
    """Count labelled taxons whose labels only duplicate a scientific name (ignoring case), per language.

    These labels inflate a language's completeness without giving its readers a common name.
    """
    statements = read_statements(spark, data_dir)
    scientific_names = property_values(statements, P_SCIENTIFIC_NAME).filter(
        F.col("value") != ""
    )
    names = (
        union_by_name(
            term_facts(read_terms(spark, data_dir), term_types=LABEL),
            as_facts(scientific_names, "scientific"),
        )
        .groupBy("entity", F.lower("value"))
        .agg(has("scientific"), F.collect_set("language").alias("languages"))
        .select(
            "entity", "has_scientific", F.explode_outer("languages").alias("language")
        )
    )
    taxons = aggregate_per_member(
        union_by_name(member_facts(statements, class_id), names),
        F.bool_or("has_scientific").alias("named"),
        F.collect_set("language").alias("languages"),
        F.collect_set(F.when(~F.col("has_scientific"), F.col("language"))).alias(
            "own_languages"
        ),
    )
    has_scientific_name = F.col("named")
    has_non_scientific_label = F.array_contains("own_languages", F.col("language"))
    return (
        taxons.withColumn("language", F.explode("languages"))
        .groupBy("language")
        .agg(
            F.count("*").alias("labelled"),
            F.count_if(~has_scientific_name).alias("no_scientific_name"),
            F.count_if(has_scientific_name & ~has_non_scientific_label).alias(
                "only_scientific"
            ),
            F.count_if(has_scientific_name & has_non_scientific_label).alias(
                "own_label"
            ),
        )
    )


def fallback_label_coverage(
    spark: SparkSession, data_dir: str, *, class_id: str = TAXON
) -> DataFrame:
    """For each known language, count taxons displayed with a label in it, a fallback label or a raw ID.

    Fallbacks are resolved transitively and may contain cycles. This is the effective coverage for
    readers, which for a small language is far higher than its direct coverage.
    """
    statements = read_statements(spark, data_dir)
    languages = _read_languages(spark, data_dir)
    labels = term_facts(read_terms(spark, data_dir), term_types=LABEL)
    taxons = aggregate_per_member(
        union_by_name(member_facts(statements, class_id), labels),
        F.collect_set("language").alias("has"),
    )
    # Only the first language in a fallback chain with a label is displayed, so each taxon is counted once.
    counts = (
        taxons.withColumn("shown", F.explode("has"))
        .join(broadcast_if_small(_build_fallback_chains(languages)), "shown")
        .filter(~F.arrays_overlap("tried_before", "has"))
        .groupBy("language")
        .agg(
            F.count_if(F.col("steps") == 0).alias("own"),
            F.count_if(F.col("steps") > 0).alias("via_fallback"),
        )
    )
    unlabelled_count = (
        class_size(statements, class_id) - F.col("own") - F.col("via_fallback")
    )
    return (
        languages.select("language")
        .join(counts, "language", "left")
        .fillna(0)
        .withColumn("bare_id", unlabelled_count)
    )


def _read_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_codes").withColumnRenamed(
        "language_code", "language"
    )


def _build_fallback_chains(languages: DataFrame) -> DataFrame:
    """Return ``language, shown, steps, tried_before`` for each language itself and each of its fallbacks."""
    edges = languages.select("language", F.coalesce("fallback_code", "language")).toDF(
        "source", "target"
    )
    preceding_window = (
        Window.partitionBy("language")
        .orderBy("steps")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = shortest_paths(edges).toDF("language", "shown", "steps")
    return chains.withColumn(
        "tried_before", F.collect_list("shown").over(preceding_window)
    )
