"""Resumable end-to-end job for the completeness study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.completeness import count_populated_fields, build_presence_flags
from lacuna.operators.profiles import LINKED_PROFILE_FLAGS, SAMPLE_PROFILE_FLAGS
from lacuna.operators.reshaping import union_by_name
from lacuna.plans.study.stages import StudySettings, StudyStages
from lacuna.vocabulary import (
    COMMONS,
    ENGLISH,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_OF,
    TAXON,
)
from lacuna.workspace import output_path

# Map flag columns to the field names used in the headline counts.
_TERM_FIELDS = {
    "has_label": "label",
    "has_description": "description",
    "has_alias": "alias",
}
_TAXON_FIELDS = {**_TERM_FIELDS, "has_common_name": "common_name"}
_COMMONS_FIELDS = {
    **_TERM_FIELDS,
    "has_group": "of_qualifier",
    "has_different_from": "different_from",
}


def completeness_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    taxon_class: str = TAXON,
    commons_class: str = COMMONS,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Run the study on the graph tables, write its extracts and snapshots, and return the headline counts.

    A rerun with the same ``output_dir`` reuses stages completed with the same inputs and settings
    and recomputes the rest.
    """
    properties = common_name_property, of_qualifier, different_from_property
    settings = StudySettings(taxon_class, commons_class, language, *properties)
    stages = StudyStages(
        spark, data_dir, output_path(spark, output_dir, "study"), settings
    )
    taxon_profiles, commons_profiles, taxon_count = stages.snapshots()
    taxons = count_populated_fields(
        build_presence_flags(taxon_profiles, "entity", SAMPLE_PROFILE_FLAGS),
        _TAXON_FIELDS,
    )
    commons = count_populated_fields(
        build_presence_flags(commons_profiles, "item", LINKED_PROFILE_FLAGS),
        _COMMONS_FIELDS,
    )
    counts = union_by_name(
        taxons.withColumns(
            {"study": F.lit("taxons"), "class_size": taxon_count.scalar()}
        ),
        commons.withColumns({"study": F.lit("commons"), "class_size": F.col("total")}),
    )
    headline_counts = counts.select(
        "study", "field", "with_value", F.col("total").alias("studied"), "class_size"
    )
    return stages.snapshot("headline_counts", lambda: headline_counts)
