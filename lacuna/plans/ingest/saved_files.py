"""Parse saved console output, extracts and query results into typed rows and profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.profiles import ROLLUP_COLUMNS, binding_profiles, rollup_profiles
from lacuna.plans.extracts.bilingual import EXTRACT_COLUMNS
from lacuna.sources.delimited import (
    LOG_MARKERS,
    drop_noise_lines,
    parse_numbered_lines,
    parse_raw_lines,
    read_lines,
    write_lines,
)
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import read_table
from lacuna.workspace import output_path


def export_noise_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    markers: Sequence[str] = LOG_MARKERS,
    output_dir: str | None = None
) -> DataFrame:
    """Drop log lines (those containing any of ``markers``) from a captured export and write the result.

    Console output interleaves warnings with rows, and downstream readers would parse them as data.
    """
    clean_lines = drop_noise_lines(read_table(spark, data_dir, "rollup_lines"), markers)
    write_lines(clean_lines, output_path(spark, output_dir, "clean_export"))
    return clean_lines


def export_profiles(lines: DataFrame) -> DataFrame:
    """Build one profile per entity from the lines of a captured term export, skipping non-data lines."""
    rollup = parse_raw_lines(drop_noise_lines(lines), ROLLUP_COLUMNS)
    return rollup_profiles(rollup.filter(F.col("entity").isNotNull()))


def snapshot_export_files(
    spark: SparkSession, export_files: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a profile snapshot from the plain or gzipped text files of a captured term export."""
    profiles = export_profiles(read_lines(spark, export_files))
    return write_snapshot(profiles, output_path(spark, output_dir, "export_profiles"))


def saved_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved bilingual extracts into typed rows, skipping headers and malformed lines.

    Empty fields and NA are read as null. Each row keeps its ``line_no``, since line order matters for
    display.
    """
    return parse_numbered_lines(
        read_table(spark, data_dir, "extract_lines"), EXTRACT_COLUMNS
    )


def commons_profiles_from_bindings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot with one nested profile per commons item from flat query service results.

    The results have one row per combination of an item's groups and links, so counting them directly
    would weight items unequally.
    """
    profiles = binding_profiles(read_table(spark, data_dir, "commons_bindings"))
    return write_snapshot(profiles, output_path(spark, output_dir, "binding_profiles"))
