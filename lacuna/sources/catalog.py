"""External tables in the session catalog. Dropping a table does not delete its data files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lacuna.sources import files

# Spark's built-in Avro format. The short name "avro" resolves only with the optional connector installed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


@dataclass(frozen=True)
class ExternalTable:
    """An external table at ``path`` with an explicit schema and comment. ``name`` may be database-qualified."""

    spark: SparkSession
    name: str
    schema: StructType
    path: str
    comment: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": self.name}
        )

    def create(self) -> None:
        """Register the table. Existing partitions are not visible until they are recovered."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}) USING {self.file_format} "
            f"{partition_clause} LOCATION :path COMMENT :comment",
            args={
                "name": self.name,
                "path": files.qualified(self.spark, self.path),
                "comment": self.comment,
            },
        )

    def write_files(self, df: DataFrame) -> None:
        """Overwrite the table's data files, bypassing the catalog."""
        if self.partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.save(
            self.path,
            self.file_format,
            mode="overwrite",
            partitionBy=list(self.partition_by),
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite all rows in the registered table, matching columns by name."""
        df.select(*self.schema.names).write.insertInto(self.name, overwrite=True)

    def recover_partitions(self) -> None:
        """Register partition directories in the catalog. This is a no-op for unpartitioned tables."""
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)
