"""Compressed Parquet snapshots that preserve array and struct columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return read_snapshot(rows.sparkSession, path, rows.schema)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a snapshot, inferring the schema from its files if ``schema`` is omitted."""
    return spark.read.load(path, format="parquet", schema=schema)
