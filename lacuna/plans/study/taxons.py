"""Completeness metrics for taxons.

The *sample* consists of taxons with an alias or a common name. It is not representative, so this
module provides jobs for both the sample and the whole class.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import make_struct
from lacuna.functions.numbers import as_of_date, format_percent, group_digits
from lacuna.operators.completeness import (
    count_field_combinations,
    compute_field_completeness,
    count_flag_patterns,
    unpivot_flags,
    total_items,
    with_signature,
)
from lacuna.operators.facts import (
    COMMON_NAME,
    count_present_fields,
    in_sample,
    label_flags,
    taxon_flags,
)
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ALIAS, ENGLISH, P_COMMON_NAME, TAXON

# Maps taxon flag columns to display names, in report order.
TAXON_FIELD_NAMES = {
    "has_alias": "alias(es)",
    "has_description": "description",
    "has_label": "label",
    "has_common_name": "taxon common name(s)",
}


def taxon_presence_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Return a presence flag for each sampled taxon and field.

    The other sample metrics aggregate these flags.
    """
    return unpivot_flags(
        _load_sample_flags(spark, data_dir, class_id, language, common_name_property),
        "item",
        TAXON_FIELD_NAMES,
    )


def taxon_completeness_combinations(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Count sampled taxons by combination of populated fields, most frequent first.

    Unlike per-field rates, combinations show whether missing values are concentrated in the same taxons.
    """
    return count_field_combinations(
        _load_sample_flags(spark, data_dir, class_id, language, common_name_property),
        TAXON_FIELD_NAMES,
    )


def taxon_missingness_combinations(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    include_complete: bool = False,
) -> DataFrame:
    """Count sampled taxons by combination of missing fields, most frequent first.

    Percentages are relative to the incomplete taxons, or to the whole sample if ``include_complete`` is set.
    """
    sample = _load_sample_flags(
        spark, data_dir, class_id, language, common_name_property
    )
    return count_field_combinations(
        sample, TAXON_FIELD_NAMES, present=False, include_empty=include_complete
    )


def taxon_field_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Count sampled taxons with and without a value for each field.

    Each count is also formatted as a percentage and an abbreviated number for reporting.
    """
    return compute_field_completeness(
        _load_sample_flags(spark, data_dir, class_id, language, common_name_property),
        TAXON_FIELD_NAMES,
    )


def taxon_population_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    as_of: datetime.date | str | None = None,
) -> DataFrame:
    """Summarize the sample's coverage of the whole class in a single row dated ``as_of``.

    Every taxon with an alias or a common name is sampled, so both counts also apply to the whole class.
    """
    return compute_population_coverage(
        _load_population_flags(
            spark, data_dir, class_id, language, common_name_property
        ),
        as_of=as_of,
    )


def compute_population_coverage(
    flags: DataFrame,
    *,
    class_size: Column | None = None,
    as_of: datetime.date | str | None = None,
) -> DataFrame:
    """Compute the ``taxon_population_coverage`` row from population flags, or sample flags and ``class_size``."""
    counts = flags.agg(
        F.count("*").alias("taxons"),
        F.count_if(in_sample()).alias("sampled"),
        *count_present_fields([ALIAS, COMMON_NAME]),
    )
    if class_size is not None:
        counts = counts.withColumn("taxons", class_size)
    taxon_count = F.col("taxons")
    return counts.withColumns(
        {
            "sampled_text": group_digits(F.col("sampled")),
            "sampled_prop": format_percent(F.col("sampled"), taxon_count, 2),
            "alias_prop": format_percent(F.col("with_alias"), taxon_count, 3),
            "common_name_prop": format_percent(
                F.col("with_common_name"), taxon_count, 3
            ),
            "as_of": as_of_date(as_of),
        }
    )


def labelled_taxon_count(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
) -> DataFrame:
    """Count total, labelled and unlabelled taxons.

    Any label counts, regardless of its content. An unlabelled taxon is displayed by its ID.
    """
    flags = label_flags(
        read_terms(spark, data_dir),
        read_statements(spark, data_dir),
        class_id,
        language,
    )
    taxon_count = F.count("*")
    labelled_count = F.count_if("has_label")
    return flags.agg(
        taxon_count.alias("taxons"),
        labelled_count.alias("labelled"),
        (taxon_count - labelled_count).alias("unlabelled"),
        F.try_divide(labelled_count, taxon_count).alias("labelled_share"),
    )


def whole_class_combinations(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Count all taxons by their four presence flags, including taxons with no populated fields.

    Unlike the sample combinations, these proportions apply to the whole class.
    """
    flags = _load_population_flags(
        spark, data_dir, class_id, language, common_name_property
    ).drop("entity")
    return count_flag_patterns(flags, flags.columns).withColumn(
        "share", F.col("items") / total_items()
    )


def taxon_gap_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """List the missing fields of each incomplete taxon as a worklist for editors."""
    flags = _load_population_flags(
        spark, data_dir, class_id, language, common_name_property
    )
    missing_fields = with_signature(flags, TAXON_FIELD_NAMES, present=False)
    return missing_fields.filter(F.col("n_fields") > 0).select(
        "entity",
        in_sample().alias("in_sample"),
        F.col("n_fields").alias("n_missing"),
        F.col("fields").alias("missing_fields"),
    )


def taxon_sample_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Compare label and description coverage across sampled, unsampled and all taxons.

    Taxons with an alias or a common name are better curated, so the sample overestimates coverage.
    This comparison quantifies that selection bias.
    """
    population_filters = {
        "sample": in_sample(),
        "rest": ~in_sample(),
        "all": F.lit(True),
    }
    count_structs = [
        make_struct(
            population=F.lit(name),
            taxons=F.count_if(predicate),
            with_label=F.count_if(predicate & F.col("has_label")),
            with_description=F.count_if(predicate & F.col("has_description")),
        )
        for name, predicate in population_filters.items()
    ]
    flags = _load_population_flags(
        spark, data_dir, class_id, language, common_name_property
    )
    counts = flags.agg(F.array(*count_structs).alias("populations"))
    return counts.select(F.inline("populations")).withColumns(
        {
            "label_share": F.try_divide("with_label", "taxons"),
            "description_share": F.try_divide("with_description", "taxons"),
        }
    )


def _load_population_flags(
    spark: SparkSession, data_dir: str, class_id: str, language: str, prop: str
) -> DataFrame:
    return taxon_flags(
        read_terms(spark, data_dir),
        read_statements(spark, data_dir),
        class_id,
        language,
        prop,
    )


def _load_sample_flags(
    spark: SparkSession, data_dir: str, class_id: str, language: str, prop: str
) -> DataFrame:
    flags = _load_population_flags(spark, data_dir, class_id, language, prop)
    return flags.filter(in_sample()).withColumnRenamed("entity", "item")
