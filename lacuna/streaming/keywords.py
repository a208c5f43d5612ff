"""Streaming join of statements and their qualifiers to produce search keywords."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.keywords import plain_keywords, qualifier_suffixes
from lacuna.operators.narrowing import bloom_prefilter
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import salted_join
from lacuna.sources.versioned import VersionedTable
from lacuna.streaming.runner import BATCH_BYTES, cached, read_stream, run_stream
from lacuna.workspace import output_path


def get_emitted_keywords_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of keywords emitted by ``stream_qualified_keywords``."""
    schema = "statement_id string, entity string, keyword string"
    return VersionedTable(spark, posixpath.join(job_dir, "keywords"), schema)


def stream_qualified_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Append a qualified search keyword as soon as both a statement and its qualifier have arrived.

    The two sides of the join can arrive in either order with unbounded delay, so each row is stored once
    in a state table with the ID of the batch in which it first appeared. That table is the stream's only
    state, and each batch shuffles only the state rows it affects.
    """
    job_dir = output_path(spark, output_dir, "qualified_keywords")
    table = get_emitted_keywords_table(spark, job_dir)
    state_schema = "statement_id string, entity string, keyword string, suffix string, version bigint"
    state_table = VersionedTable(spark, posixpath.join(job_dir, "halves"), state_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = bloom_prefilter(
            state_table.read().filter(F.col("version") < batch_id),
            batch_df,
            "statement_id",
        )
        combined_state = batch_df.withColumn(
            "version", F.lit(batch_id).cast("bigint")
        ).unionByName(previous_state)
        with cached(
            combined_state.groupBy(*batch_df.columns).agg(
                F.min("version").alias("version")
            )
        ) as affected_state:
            state_table.upsert(
                affected_state.filter(F.col("version") == batch_id), batch_id
            )
            keywords = (
                affected_state.dropna(subset="keyword")
                .drop("suffix")
                .withColumnRenamed("version", "stated")
            )
            suffixes = affected_state.dropna(subset="suffix").drop("entity", "keyword")
            new_matches = salted_join(suffixes, keywords, ["statement_id"]).filter(
                F.greatest("version", "stated") == batch_id
            )
            table.upsert(
                new_matches.select(
                    "statement_id",
                    "entity",
                    F.concat("keyword", "suffix").alias("keyword"),
                ),
                batch_id,
            )

    statements = plain_keywords(
        read_stream(spark, data_dir, "entity_statements", batch_bytes)
    )
    qualifiers = qualifier_suffixes(
        read_stream(spark, data_dir, "statement_qualifiers", batch_bytes)
    )
    run_stream(union_by_name(statements, qualifiers), write_batch, job_dir, every)
    return table.read()
