"""Study report tables, built from saved snapshots rather than the graph."""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import make_struct
from lacuna.operators.completeness import (
    count_field_combinations,
    compute_field_completeness,
    build_presence_flags,
)
from lacuna.operators.patterns import create_entity_df
from lacuna.operators.profiles import LINKED_PROFILE_FLAGS, SAMPLE_PROFILE_FLAGS
from lacuna.operators.reshaping import union_by_name
from lacuna.plans.listings.profiles import (
    format_commons_profiles,
    format_taxon_profiles,
)
from lacuna.plans.study.commons import (
    summarize_flag_combinations,
    compute_coverage_by_section,
)
from lacuna.plans.study.stages import (
    COMMONS_PROFILES,
    TAXON_COUNT,
    TAXON_PROFILES,
    StudySettings,
    StudyStages,
)
from lacuna.plans.study.taxons import TAXON_FIELD_NAMES, compute_population_coverage
from lacuna.session import run_concurrently
from lacuna.sources.snapshots import read_snapshot, write_snapshot
from lacuna.sources.tables import read_table
from lacuna.vocabulary import (
    COMMONS,
    ENGLISH,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_OF,
    TAXON,
)
from lacuna.workspace import output_path

# Maps each count column in the population coverage table to its percentage column.
_COVERAGE_ENTRIES = {
    "sampled": "sampled_prop",
    "with_alias": "alias_prop",
    "with_common_name": "common_name_prop",
}


def study_report_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] | None = None,
    output_dir: str | None = None,
    taxon_class: str = TAXON,
    commons_class: str = COMMONS,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    of_qualifier: str = P_OF,
    different_from_property: str = P_DIFFERENT_FROM,
) -> DataFrame:
    """Write the eight report tables from the study snapshots and return their union.

    Completed snapshots in ``output_dir`` with matching settings are reused, and missing ones are
    written first. The listings are filtered to ``ids``, which defaults to the review list.
    """
    properties = common_name_property, of_qualifier, different_from_property
    study_dir = output_path(spark, output_dir, "study")
    settings = StudySettings(taxon_class, commons_class, language, *properties)
    StudyStages(spark, data_dir, study_dir, settings).snapshots()
    entities = (
        read_table(spark, data_dir, "review_list")
        if ids is None
        else create_entity_df(spark, ids)
    )
    return _union_report_tables(write_report(study_dir, entities))


def write_report(study_dir: str, entities: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the tables in ``<study_dir>/report`` from the snapshots, filtering listings to ``entities``."""
    taxons, commons, taxon_count = (
        read_snapshot(entities.sparkSession, posixpath.join(study_dir, stage))
        for stage in (TAXON_PROFILES, COMMONS_PROFILES, TAXON_COUNT)
    )
    taxon_flags = build_presence_flags(taxons, "entity", SAMPLE_PROFILE_FLAGS)
    commons_flags = build_presence_flags(commons, "item", LINKED_PROFILE_FLAGS)
    ids = entities.select("entity").distinct()
    tables = {
        "taxon_completeness_combinations": count_field_combinations(
            taxon_flags, TAXON_FIELD_NAMES
        ),
        "taxon_missingness_combinations": count_field_combinations(
            taxon_flags, TAXON_FIELD_NAMES, present=False
        ),
        "taxon_field_completeness": compute_field_completeness(
            taxon_flags, TAXON_FIELD_NAMES
        ),
        "taxon_population_coverage": compute_population_coverage(
            taxon_flags, class_size=taxon_count.scalar()
        ),
        "commons_field_rates": compute_coverage_by_section(commons_flags),
        "commons_combinations_by_richness": summarize_flag_combinations(commons_flags),
        "taxon_listing": format_taxon_profiles(taxons.join(ids, "entity", "left_semi")),
        "commons_listing": format_commons_profiles(
            commons.join(ids.toDF("item"), "item", "left_semi")
        ),
    }
    writers = (
        partial(write_snapshot, df, posixpath.join(study_dir, "report", name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(entities.sparkSession, *writers)))


def _union_report_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("report_table"), *_alias_report_columns(df.columns))
        for name, df in tables.items()
    )
    return union_by_name(*tagged_dfs).select(
        "report_table", "entry", "position", "items", "total", "prop", "cells"
    )


def _alias_report_columns(columns: Sequence[str]) -> list[Column | str]:
    """Map a report table's columns to the common report schema."""
    if "item_shown" in columns:
        position, key, *cells = columns
        return [position, F.col(key).alias("entry"), F.array(*cells).alias("cells")]
    if "taxons" in columns:
        entries = [
            make_struct(entry=F.lit(name), items=F.col(name), prop=F.col(prop))
            for name, prop in _COVERAGE_ENTRIES.items()
        ]
        return [F.col("taxons").alias("total"), F.inline(F.array(*entries))]
    aliases = {
        "fields": "entry",
        "field": "entry",
        "with_value": "items",
        "with_prop": "prop",
    }
    return [F.col(name).alias(aliases.get(name, name)) for name in columns]
