"""Import the term table from its source and partition it for analysis.

The source is the database given as ``source``, or by default the table's file copy in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.patterns import matches_any
from lacuna.sources import schemas
from lacuna.sources.catalog import AVRO, ExternalTable
from lacuna.sources.relational import JdbcTable, scan_in_ranges
from lacuna.sources.tables import read_terms
from lacuna.vocabulary import ENGLISH, TERM_TYPES
from lacuna.workspace import output_path


def term_table_import(
    spark: SparkSession,
    data_dir: str,
    *,
    source: JdbcTable | None = None,
    ranges: int = 4,
    table: str = "imported_terms",
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the full term table into Avro files and register them as an external table.

    The table is dropped first and registered last, so readers never see a partial copy.
    """
    path = output_path(spark, output_dir, "imported_terms")
    target = ExternalTable(
        spark, table, schemas.TERMS, path, "Full copy of the term table", AVRO
    )
    target.drop()
    if source is None:
        terms = scan_in_ranges(read_terms(spark, data_dir), "term_row_id", ranges)
    else:
        terms = source.read_in_ranges(spark, schemas.TERMS, "term_row_id", ranges)
    target.write_files(terms)
    target.create()
    target.recover_partitions()
    return target.read()


def english_term_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    source: JdbcTable | None = None,
    ranges: int = 4,
    language: str = ENGLISH,
) -> DataFrame:
    """Read the numeric entity id, type and text of all item terms in one language, without cleaning.

    Filters and column pruning are pushed down to the source.
    """
    if source is None:
        terms = read_terms(spark, data_dir)
    else:
        terms = source.read_in_ranges(spark, schemas.TERMS, "term_row_id", ranges)
    predicate = (
        matches_any("term_entity_type", "item")
        & matches_any("term_language", language)
        & matches_any("term_type", TERM_TYPES)
    )
    return terms.filter(predicate).select("term_entity_id", "term_type", "term_text")


def term_partition_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "terms_by_language",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the terms to an external table partitioned by language and return its counts per partition.

    Single-language jobs then scan only one partition. Null and empty languages share a partition, read as null.
    """
    path = output_path(spark, output_dir, "terms_by_language")
    target = ExternalTable(
        spark,
        table,
        schemas.TERMS,
        path,
        "The term table, by language",
        partition_by=["term_language"],
    )
    target.drop()
    target.write_files(read_terms(spark, data_dir))
    target.create()
    target.recover_partitions()
    return (
        target.read()
        .groupBy("term_language")
        .agg(
            F.count("*").alias("term_rows"),
            F.count_distinct("term_full_entity_id").alias("entities"),
        )
    )
