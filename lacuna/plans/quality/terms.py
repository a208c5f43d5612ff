"""Audits of the term table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.identifiers import is_item_id, starts_with_item_id
from lacuna.functions.text import empty_to_null, search_key
from lacuna.operators.facts import as_facts, has, term_facts
from lacuna.operators.gathering import drop_uniform_groups, repartition_with_salt
from lacuna.operators.patterns import TERM_KEY_FIELDS, item_terms
from lacuna.operators.reshaping import union_by_name
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import read_staged, read_terms
from lacuna.vocabulary import ALIAS, DESCRIPTION, ENGLISH, LABEL, NAME_TYPES
from lacuna.workspace import output_path

# Text defects that are hard to spot but prevent user input from matching the stored name.
NAME_DEFECT_PATTERNS = {
    "stray_space": r"\A | \z|  ",
    "odd_white_space": r"[\t\n\r\xA0]",
    "markup": r"</?[A-Za-z]+>|&[a-z]+;",
    "mixed_scripts": r"\p{IsLatin}[\p{IsCyrillic}\p{IsGreek}]|[\p{IsCyrillic}\p{IsGreek}]\p{IsLatin}",
    "separate_accent": r"\p{IsLatin}[\x{300}-\x{36F}]",
}


def placeholder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify labels with an id-like prefix as the item's own id, another id, or a real label.

    The first two are placeholders. The third, ``prefix_only``, is a false positive that the commons study
    also filters out.
    """
    text = F.col("text")
    kind = (
        F.when(text == F.col("entity"), "own_id")
        .when(is_item_id(text), "other_id")
        .otherwise("prefix_only")
    )
    labels = item_terms(read_terms(spark, data_dir), term_types=LABEL)
    # Unlike the regex, the prefix filter can be pushed down and checked against file statistics.
    candidates = labels.filter(text.startswith("Q") & starts_with_item_id(text))
    return candidates.select(
        "entity", "language", text.alias("label"), kind.alias("kind")
    ).distinct()


def name_text_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels and aliases that match any of ``NAME_DEFECT_PATTERNS``, with one row per defect."""
    defects = F.array(
        *(
            F.when(F.col("text").rlike(pattern), defect)
            for defect, pattern in NAME_DEFECT_PATTERNS.items()
        )
    )
    names = item_terms(read_terms(spark, data_dir), term_types=NAME_TYPES)
    name_defects = names.select(
        "entity", "language", "term_type", "text", F.explode(defects).alias("defect")
    )
    return name_defects.filter(F.col("defect").isNotNull()).distinct()


def term_table_deduplication(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated term table, keeping each term's oldest row and its row count as ``copies``.

    Rows with a null entity id might belong to different entities, so they are never merged.
    """
    terms = read_terms(spark, data_dir)
    dedup_keys = [*TERM_KEY_FIELDS, "term_text"]
    null_entity_key = F.when(
        F.col("term_full_entity_id").isNull(), F.col("term_row_id")
    )
    payload = F.struct(*(name for name in terms.columns if name not in dedup_keys))
    merged = terms.groupBy(*dedup_keys, null_entity_key).agg(
        F.min_by(payload, "term_row_id").alias("oldest"), F.count("*").alias("copies")
    )
    deduplicated = merged.select(*dedup_keys, "oldest.*", "copies").select(
        *terms.columns, "copies"
    )
    return write_snapshot(
        deduplicated, output_path(spark, output_dir, "deduplicated_terms")
    )


def conflicting_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items with multiple distinct labels, or descriptions, in one language.

    An item should have one of each. Conflicting values cause row fan-out in extracts and make the
    displayed value arbitrary.
    """
    group_keys = ["entity", "language", "term_type"]
    terms = item_terms(read_terms(spark, data_dir), term_types=[LABEL, DESCRIPTION])
    partitioned_terms = repartition_with_salt(
        terms.select(*group_keys, "text", "term_row_id"), group_keys
    )
    return (
        drop_uniform_groups(partitioned_terms, "text")
        .groupBy(*group_keys, "text")
        .agg(
            F.count("*").alias("rows"),
            F.min("term_row_id").alias("first"),
            F.max("term_row_id").alias("last"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("rows").alias("n_rows"),
            F.min_by("text", "first").alias("oldest_text"),
            F.max_by("text", "last").alias("newest_text"),
        )
        .filter(F.col("n_texts") > 1)
    )


def search_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored terms whose search key is missing or no longer matches their text.

    Lookups use the search key, so these terms count as present but cannot be found.
    """
    stored_key = F.col("term_search_key")
    expected_key = F.col("expected_key")
    problem = F.when(empty_to_null(stored_key).isNull(), "missing").otherwise("stale")
    audited = read_terms(spark, data_dir).select(
        "term_row_id",
        stored_key,
        search_key(F.col("term_text")).alias("expected_key"),
        problem.alias("problem"),
    )
    return audited.filter(~expected_key.eqNullSafe(stored_key) & (expected_key != ""))


def alias_source_reconciliation(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Compare each staged entity's aliases with those in the term table: same, overlap or disjoint.

    The sources are extracted on different days, so this measures the drift between them.
    """
    staged = (
        read_staged(spark, data_dir, "staged_aliases")
        .toDF("entity", "value")
        .filter(F.col("value") != "")
    )
    in_staged = F.col("has_staged")
    in_terms = F.col("has_alias")
    counts = (
        union_by_name(
            as_facts(staged, "staged"),
            term_facts(read_terms(spark, data_dir), language, ALIAS),
        )
        .groupBy("entity", "value")
        .agg(has("staged"), has(ALIAS))
        .groupBy("entity")
        .agg(
            F.count_if(in_staged & in_terms).alias("in_both"),
            F.count_if(~in_terms).alias("only_staged"),
            F.count_if(~in_staged).alias("only_terms"),
        )
    )
    in_both = F.col("in_both")
    only_staged = F.col("only_staged")
    only_terms = F.col("only_terms")
    status = (
        F.when(only_staged + only_terms == 0, "same")
        .when(in_both == 0, "disjoint")
        .otherwise("overlap")
    )
    return counts.filter(in_both + only_staged > 0).withColumn("status", status)
