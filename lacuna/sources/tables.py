"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory under a data directory."""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lacuna.sources.delimited import drop_header_rows
from lacuna.sources.footers import find_first_schema_mismatch
from lacuna.sources.schemas import TABLE_SCHEMAS

GRAPH_TABLES = ("entity_terms", "entity_statements", "statement_qualifiers")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


class Graph(NamedTuple):
    """The three tables of a knowledge graph."""

    terms: DataFrame
    statements: DataFrame
    qualifiers: DataFrame


def table_path(data_dir: str, table: str) -> str:
    """Return the storage path of ``table``."""
    return posixpath.join(data_dir, f"{table}.parquet")


def get_read_schema(table: str) -> StructType:
    """Return the declared schema without comment metadata, which would propagate to derived columns."""
    return StructType(
        [StructField(field.name, field.dataType) for field in TABLE_SCHEMAS[table]]
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazily read a table with its declared schema, without opening any files. Supports partitioned tables."""
    schema = get_read_schema(table)
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table))
        .selectExpr(*schema.names)
    )


def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the term table: one row per stored label, description or alias."""
    return read_table(spark, data_dir, "entity_terms")


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement table: one row per stated property value."""
    return read_table(spark, data_dir, "entity_statements")


def read_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the qualifier table: one row per statement qualifier."""
    return read_table(spark, data_dir, "statement_qualifiers")


def read_staged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a staging table, dropping header rows and rows with a null entity."""
    return drop_header_rows(read_table(spark, data_dir, table), "entity").dropna(
        subset="entity"
    )


def load_graph(spark: SparkSession, data_dir: str, *, check: bool = False) -> Graph:
    """Read the three graph tables, validating their file schemas first if ``check`` is set."""
    if check:
        for table in GRAPH_TABLES:
            check_schema(spark, data_dir, table)
    return Graph(*(read_table(spark, data_dir, table) for table in GRAPH_TABLES))


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``SchemaError`` unless every file in the table has all declared columns with the declared types.

    Spark reads missing columns as nulls, so a schema mismatch could be mistaken for a very incomplete graph.
    """
    if mismatch := find_first_schema_mismatch(
        read_table(spark, data_dir, table), table_path("/", table)
    ):
        file, errors = mismatch
        raise SchemaError(f"Table {table}, file {file}: {errors}")
