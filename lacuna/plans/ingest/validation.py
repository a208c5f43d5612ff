"""Data quality checks to run on the graph tables before analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.identifiers import is_item_id
from lacuna.functions.text import empty_to_null
from lacuna.operators.patterns import has_null_key_field
from lacuna.operators.reshaping import union_by_name
from lacuna.sources.tables import load_graph
from lacuna.vocabulary import P_COMMON_NAME


def graph_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid rows that downstream jobs cannot use, per graph table and check.

    A row is counted once for each check it fails. A table with a missing or mistyped column raises
    ``SchemaError`` instead.
    """
    terms, statements, qualifiers = load_graph(spark, data_dir, check=True)
    return union_by_name(
        _check_terms(terms),
        _check_statements(statements),
        _check_qualifiers(qualifiers, statements),
    )


def _check_terms(terms: DataFrame) -> DataFrame:
    expected_id = F.concat(F.lit("Q"), F.col("term_entity_id").cast("string"))
    return _count_check_failures(
        terms.withColumn("count", F.lit(1)),
        "entity_terms",
        missing_field=has_null_key_field(),
        no_text=_is_blank("term_text"),
        id_mismatch=(F.col("term_entity_type") == "item")
        & (F.col("term_full_entity_id") != expected_id),
    )


def _check_statements(statements: DataFrame) -> DataFrame:
    return _count_check_failures(
        statements.withColumn("count", F.lit(1)),
        "entity_statements",
        no_value=_is_blank("value"),
        bad_item_id=(F.col("value_type") == "item")
        & ~_is_blank("value")
        & ~is_item_id(F.col("value")),
        untagged_name=(F.col("property") == P_COMMON_NAME) & F.col("language").isNull(),
    )


def _check_qualifiers(qualifiers: DataFrame, statements: DataFrame) -> DataFrame:
    qualifier_counts = qualifiers.groupBy(
        "statement_id", _is_blank("value").alias("blank")
    ).count()
    statement_ids = (
        statements.select("statement_id").distinct().withColumn("known", F.lit(True))
    )
    return _count_check_failures(
        qualifier_counts.join(statement_ids, "statement_id", "left"),
        "statement_qualifiers",
        no_value=F.col("blank"),
        orphan=F.col("known").isNull(),
    )


def _is_blank(column: str) -> Column:
    return empty_to_null(F.col(column)).isNull()


def _count_check_failures(
    df: DataFrame, table_name: str, **checks: Column
) -> DataFrame:
    """Return one row of counts per check from a single pass over ``df``, weighting rows by ``count``."""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    failure_counts = [
        count_rows_where(is_invalid).alias(name) for name, is_invalid in checks.items()
    ]
    counts = df.agg(count_rows_where(F.lit(True)).alias("total_rows"), *failure_counts)
    check_results = counts.unpivot(
        "total_rows", list(checks), "check_name", "failed_rows"
    )
    return check_results.select(
        F.lit(table_name).alias("table_name"), "check_name", "failed_rows", "total_rows"
    )
