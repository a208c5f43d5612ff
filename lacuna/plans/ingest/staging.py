"""Load delivered alias and common-name files into staging tables and join them to the term table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.profiles import extract_profiles, term_rollup
from lacuna.operators.reshaping import union_by_name
from lacuna.sources import schemas
from lacuna.sources.catalog import ExternalTable
from lacuna.sources.delimited import drop_header_rows, read_large_tsv, write_raw_tsv
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import read_staged, read_terms
from lacuna.vocabulary import ENGLISH
from lacuna.workspace import materialize, output_path


def load_staging_tables(
    spark: SparkSession,
    alias_files: str,
    common_name_files: str,
    *,
    table_prefix: str = "staging_",
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the alias and common-name staging tables with the delivered TSV files.

    Header rows are skipped at any position. Only empty fields are read as null, since NA is a valid name.
    Reads both tables back and returns their union as ``staging_table, entity, name_text``.
    """
    sources = {
        "aliases": (
            alias_files,
            schemas.STAGED_ALIASES,
            "Last delivery of English aliases",
        ),
        "common_names": (
            common_name_files,
            schemas.STAGED_COMMON_NAMES,
            "Last delivery of English common names",
        ),
    }
    staged_dfs = []
    for source_name, (files, schema, comment) in sources.items():
        path = output_path(spark, output_dir, f"staging_{source_name}")
        table = ExternalTable(spark, table_prefix + source_name, schema, path, comment)
        source_df = drop_header_rows(
            read_large_tsv(spark, files, schema, null=""), "entity"
        )
        table.drop()
        table.create()
        table.replace_rows(source_df)
        staged_dfs.append(
            table.read()
            .select(F.lit(source_name), "*")
            .toDF("staging_table", "entity", "name_text")
        )
    return union_by_name(*staged_dfs)


def term_rollup_export(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ENGLISH,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each staged entity's terms, aliases and common names as gzipped, unquoted text.

    There is one row per entity and term type. Tabs and line breaks inside values are replaced with
    spaces in the files but preserved in the returned DataFrame.
    """
    rollup = materialize(term_rollup(*_read_staged_inputs(spark, data_dir), language))
    write_raw_tsv(rollup, output_path(spark, output_dir, "term_rollup"))
    return rollup


def staged_entity_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ENGLISH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one nested profile per staged entity, built directly from the staging and term tables.

    The schema matches that of profiles parsed from a text export, but values are never split on commas
    or misread as null.
    """
    profiles = extract_profiles(*_read_staged_inputs(spark, data_dir), language)
    return write_snapshot(
        profiles, output_path(spark, output_dir, "staged_entity_profiles")
    )


def _read_staged_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    aliases = read_staged(spark, data_dir, "staged_aliases")
    common_names = read_staged(spark, data_dir, "staged_common_names")
    return aliases, common_names, read_terms(spark, data_dir)
