"""Storage helpers for job outputs and intermediate tables."""

import logging
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import is_local
from lacuna.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_APP_SUBDIR = "lacuna"

MAX_BROADCAST_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    Local sessions fall back to a temporary directory. On a cluster, it must be configured explicitly.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lacuna-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output ``name`` under ``output_dir``, which defaults to a new shared directory.

    Jobs write only to these subdirectories, so nothing else in ``output_dir`` is overwritten.
    """
    if not output_dir:
        output_dir = posixpath.join(
            shared_dir(spark), _APP_SUBDIR, f"run-{uuid.uuid4().hex}"
        )
        logging.getLogger(__name__).warning(
            "No output_dir was given, so %s is saved in %s", name, output_dir
        )
    return posixpath.join(output_dir, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate
    size statistics. The table is deleted when the application ends.
    """
    spark = rows.sparkSession
    path = posixpath.join(
        files.create_scratch_folder(
            spark, posixpath.join(shared_dir(spark), _APP_SUBDIR)
        ),
        "rows",
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a table of narrow rows and add a broadcast hint unless it exceeds ``max_rows``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized = materialize(rows)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )
