"""Streaming jobs that consume the term table's change feed."""

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.changes import DELETE, INSERT, UPDATE, is_delete, last_edits
from lacuna.sources import schemas
from lacuna.sources.versioned import VersionedTable, merge_by
from lacuna.streaming.runner import (
    BATCH_BYTES,
    deduplicate_stream,
    read_stream,
    run_stream,
)
from lacuna.workspace import output_path

_HOUR_KEY = ("edit_date", "edit_hour", "language")


def get_latest_edits_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of the latest edit per term row, maintained by ``stream_latest_term_state``."""
    return VersionedTable(
        spark, posixpath.join(job_dir, "edits"), schemas.TERM_EDITS, last_edits
    )


def stream_latest_term_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest state of every edited term row.

    Deleted rows are retained as tombstones so that an older, late-arriving edit cannot restore them.
    """
    job_dir = output_path(spark, output_dir, "latest_term_state")
    table = get_latest_edits_table(spark, job_dir)
    run_stream(
        read_stream(spark, data_dir, "term_edits", batch_bytes),
        table.upsert,
        job_dir,
        every,
    )
    return table.read().select(
        "term_row_id",
        F.col("edit_id").alias("last_edit_id"),
        is_delete().alias("deleted"),
        F.col("term_full_entity_id").alias("entity"),
        F.col("term_language").alias("language"),
        "term_type",
        "term_text",
    )


def get_hourly_counts_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the counts table maintained by ``stream_hourly_edit_counts``."""
    schema = (
        "edit_date date, edit_hour int, language string, "
        "edits bigint, inserts bigint, updates bigint, deletes bigint, late_edits bigint"
    )
    return VersionedTable(
        spark, posixpath.join(job_dir, "counts"), schema, merge_by(_HOUR_KEY, F.sum)
    )


def stream_hourly_edit_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_minutes: float = 10,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated edits per language and event-time hour.

    A late edit counts toward the hour in which it was made and toward that hour's ``late_edits``,
    so counts for past hours may increase.
    """
    job_dir = output_path(spark, output_dir, "hourly_edit_counts")
    table = get_hourly_counts_table(spark, job_dir)
    edit_events = read_stream(spark, data_dir, "term_edits", batch_bytes).select(
        "edit_id",
        "edit_kind",
        F.to_date("edited_at").alias("edit_date"),
        F.hour("edited_at").alias("edit_hour"),
        F.col("term_language").alias("language"),
        (
            F.col("logged_at") - F.col("edited_at")
            > timedelta(minutes=late_after_minutes)
        ).alias("is_late"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_by_kind = [
            F.count_if(F.col("edit_kind") == kind).alias(f"{kind}s")
            for kind in (INSERT, UPDATE, DELETE)
        ]
        agg_exprs = [
            F.count("*").alias("edits"),
            *counts_by_kind,
            F.count_if("is_late").alias("late_edits"),
        ]
        table.upsert(batch_df.groupBy(*_HOUR_KEY).agg(*agg_exprs), batch_id)

    run_stream(
        deduplicate_stream(edit_events.filter(F.col("language").isNotNull())),
        write_batch,
        job_dir,
        every,
    )
    return table.read()
