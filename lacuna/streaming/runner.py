"""Helpers for reading tables as streams and writing streams to tables."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import is_local
from lacuna.sources import files
from lacuna.sources.tables import get_read_schema, table_path

# Caps the micro-batch size, which also limits the work lost on failure.
BATCH_BYTES = 64 * 2**30

# A foreachBatch callback that takes a micro-batch and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a lookup per write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's files as a stream with its declared schema."""
    path = table_path(data_dir, table)
    schema = get_read_schema(table)
    if files.is_file(spark, path):
        # The file stream source accepts only directories and globs, so express the file name as a glob.
        path = table_path(data_dir, f"{{{table}}}")
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    return stream.selectExpr(*schema.names)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines duplicates before the shuffle. A row is new if its minimum and maximum batch timestamps
    are equal. Replayed batches keep their original timestamp.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return distinct_rows.filter("is_new").drop("is_new")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a batch. Materialized tables would outlive their batches and accumulate."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stream(
    stream: DataFrame, write_batch: BatchWriter, job_dir: str, every: str | None = None
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``.

    After a restart, the last batch may be replayed with the same ID and rows.
    """
    run_streams([(stream, write_batch, job_dir)], every)


def run_streams(
    query_specs: Sequence[tuple[DataFrame, BatchWriter, str]], every: str | None = None
) -> None:
    """Run several streams concurrently, as in ``run_stream``. If one query fails, all are stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for stream, write_batch, job_dir in query_specs:
            writer = (
                stream.writeStream.foreachBatch(write_batch)
                .outputMode("update")
                .trigger(**trigger)
            )
            with _use_state_store_defaults(stream.sparkSession):
                queries.append(
                    writer.start(checkpointLocation=posixpath.join(job_dir, "progress"))
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding session settings.

    RocksDB is used because state that never expires would outgrow Spark's default on-heap store. Each
    partition has its own state stores, so local mode should use no more shuffle partitions than cores.
    """
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
