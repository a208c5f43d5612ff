"""Study metrics for graphs available only as a saved export or query response."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators.completeness import count_field_combinations, build_presence_flags
from lacuna.operators.profiles import (
    EXTRACT_PROFILE_FLAGS,
    LINKED_PROFILE_FLAGS,
    binding_profiles,
)
from lacuna.plans.ingest.saved_files import export_profiles
from lacuna.plans.study.commons import compute_coverage_by_section
from lacuna.plans.study.taxons import TAXON_FIELD_NAMES
from lacuna.sources.tables import read_table


def export_completeness_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities in a saved term export by combination of populated fields."""
    profiles = export_profiles(read_table(spark, data_dir, "rollup_lines"))
    return count_field_combinations(
        build_presence_flags(profiles, "entity", EXTRACT_PROFILE_FLAGS),
        TAXON_FIELD_NAMES,
    )


def bindings_field_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field coverage for the commons items in a query service response."""
    profiles = binding_profiles(read_table(spark, data_dir, "commons_bindings"))
    return compute_coverage_by_section(
        build_presence_flags(profiles, "item", LINKED_PROFILE_FLAGS)
    )
