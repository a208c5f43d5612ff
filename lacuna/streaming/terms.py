"""Streaming jobs that consume the term table."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.text import empty_to_null
from lacuna.operators.facts import count_present_fields, has, term_facts
from lacuna.operators.patterns import TERM_KEY_FIELDS, instances_of, has_null_key_field
from lacuna.sources import schemas
from lacuna.sources.tables import read_statements
from lacuna.sources.versioned import VersionedTable, merge_by
from lacuna.streaming.runner import (
    BATCH_BYTES,
    deduplicate_stream,
    read_stream,
    run_stream,
    run_streams,
)
from lacuna.vocabulary import ENGLISH, TAXON, TERM_TYPES
from lacuna.workspace import materialize, output_path

INGESTED_COLUMNS = ("entity", "entity_type", "language", "term_type", "term_text")


def get_ingested_terms_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of valid terms written by ``stream_term_ingest``."""
    schema = ", ".join(f"{name} string" for name in INGESTED_COLUMNS)
    return VersionedTable(spark, posixpath.join(job_dir, "terms"), schema)


def get_rejected_terms_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the quarantine table of unmodified rows rejected by ``stream_term_ingest``."""
    return VersionedTable(spark, posixpath.join(job_dir, "rejected"), schemas.TERMS)


def stream_term_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Append valid, deduplicated terms to a table and quarantine rows with a missing key field or text.

    This keeps a clean copy up to date without a full reload. Duplicates may arrive with any delay.
    """
    job_dir = output_path(spark, output_dir, "term_ingest")
    ingested_table = get_ingested_terms_table(spark, job_dir)
    rejected_table = get_rejected_terms_table(spark, job_dir)
    terms = read_stream(spark, data_dir, "entity_terms", batch_bytes)
    valid_terms = (
        terms.filter(~_is_unusable())
        .select(*TERM_KEY_FIELDS, "term_text")
        .toDF(*INGESTED_COLUMNS)
    )
    # Rejected rows need no deduplication, so they are written by a separate, stateless query.
    rejected_query_spec = (
        terms.filter(_is_unusable()),
        rejected_table.upsert,
        rejected_table.path,
    )
    run_streams(
        [
            (deduplicate_stream(valid_terms), ingested_table.upsert, job_dir),
            rejected_query_spec,
        ],
        every,
    )
    return ingested_table.read()


def get_term_flags_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the flags table maintained by ``stream_taxon_term_flags``."""
    schema = (
        "entity string, has_label boolean, has_description boolean, has_alias boolean"
    )
    return VersionedTable(
        spark, posixpath.join(job_dir, "flags"), schema, merge_by(["entity"], F.bool_or)
    )


def stream_taxon_term_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain flags for the term types seen for each taxon. Class membership is read once at startup.

    Flags only change from false to true, so batches can be merged in any order and the query is stateless.
    """
    job_dir = output_path(spark, output_dir, "taxon_term_flags")
    table = get_term_flags_table(spark, job_dir)
    taxons = materialize(instances_of(read_statements(spark, data_dir), class_id))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        term_flags = batch_df.groupBy("entity").agg(*map(has, TERM_TYPES))
        table.upsert(term_flags.join(taxons, "entity", "left_semi"), batch_id)

    run_stream(
        term_facts(read_stream(spark, data_dir, "entity_terms", batch_bytes), language),
        write_batch,
        job_dir,
        every,
    )
    return table.read()


def get_language_counts_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the counts table maintained by ``stream_language_coverage``."""
    schema = (
        "language string, with_label bigint, with_description bigint, with_alias bigint"
    )
    return VersionedTable(
        spark, posixpath.join(job_dir, "counts"), schema, merge_by(["language"], F.sum)
    )


def stream_language_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact per-language counts of items with a label, with a description and with an alias.

    Each item is counted once per language and term type, in the batch where its first such term arrives.
    """
    job_dir = output_path(spark, output_dir, "language_coverage")
    table = get_language_counts_table(spark, job_dir)
    facts = term_facts(read_stream(spark, data_dir, "entity_terms", batch_bytes)).drop(
        "value"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        term_flags = batch_df.withColumns(
            {f"has_{field}": F.col("field") == field for field in TERM_TYPES}
        )
        table.upsert(
            term_flags.groupBy("language").agg(*count_present_fields(TERM_TYPES)),
            batch_id,
        )

    run_stream(deduplicate_stream(facts), write_batch, job_dir, every)
    return table.read()


def _is_unusable() -> Column:
    return has_null_key_field() | empty_to_null(F.col("term_text")).isNull()
