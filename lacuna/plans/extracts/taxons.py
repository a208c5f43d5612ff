"""Extracts and profiles of taxons."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators.facts import common_name_facts, term_facts
from lacuna.operators.patterns import ValueFilter, filter_to_instances
from lacuna.operators.profiles import sample_profiles
from lacuna.operators.reshaping import union_with_source
from lacuna.sources.delimited import read_tsv, write_tsv
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ALIAS, ENGLISH, P_COMMON_NAME, TAXON
from lacuna.workspace import output_path


def class_common_names(
    statements: DataFrame,
    class_id: str,
    languages: ValueFilter,
    property_id: str = P_COMMON_NAME,
) -> DataFrame:
    """Return distinct ``entity, language, taxon_common_name`` rows for the members of a class."""
    names = common_name_facts(statements, languages, property_id).drop("field")
    return filter_to_instances(
        names.withColumnRenamed("value", "taxon_common_name"), statements, class_id
    )


def class_aliases(
    terms: DataFrame, statements: DataFrame, class_id: str, languages: ValueFilter
) -> DataFrame:
    """Return distinct ``entity, language, alias`` rows for the members of a class."""
    aliases = (
        term_facts(terms, languages, ALIAS)
        .drop("field")
        .withColumnRenamed("value", "alias")
    )
    return filter_to_instances(aliases, statements, class_id)


def taxon_common_names_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every taxon's distinct common names in one language as TSV files.

    Together with the alias extract, these files define the study sample.
    """
    names = class_common_names(
        read_statements(spark, data_dir), class_id, language, common_name_property
    )
    return _write_names(names, output_path(spark, output_dir, "taxon_common_names"))


def taxon_aliases_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every taxon's distinct aliases in one language as TSV files.

    Together with the common-name extract, these files define the study sample.
    """
    aliases = class_aliases(
        read_terms(spark, data_dir),
        read_statements(spark, data_dir),
        class_id,
        language,
    )
    return _write_names(aliases, output_path(spark, output_dir, "taxon_aliases"))


def tagged_extracts_union(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    common_name_property: str = P_COMMON_NAME,
) -> DataFrame:
    """Union the common-name and alias extracts for all languages, tagging each row with its source.

    The result covers all taxon names except labels. A name present in both extracts appears twice.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    extracts = {
        "taxon_common_names": class_common_names(
            statements, class_id, None, common_name_property
        ),
        "aliases": class_aliases(terms, statements, class_id, None),
    }
    return union_with_source(extracts)


def taxon_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot with one nested profile per taxon that has an alias or a common name.

    Values are stored intact as array elements. Downstream reports can read the snapshot instead of the graph.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    profiles = sample_profiles(
        terms, statements, class_id, language, common_name_property
    )
    return write_snapshot(profiles, output_path(spark, output_dir, "taxon_profiles"))


def _write_names(names: DataFrame, path: str) -> DataFrame:
    """Write single-language names as TSV files, then read them back and return the result.

    Nulls are written as empty fields, so the literal name NA is preserved.
    """
    output_df = names.drop("language")
    write_tsv(output_df, path, null="")
    return read_tsv(output_df.sparkSession, path, output_df.schema, null="")
