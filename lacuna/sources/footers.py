"""Per-file schema validation for Parquet tables, using only footer metadata."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_FILES_PER_TASK = 500


def find_first_schema_mismatch(
    df: DataFrame, folder_name: str
) -> tuple[str, str] | None:
    """Return the path and errors of the first file with a missing or mistyped column of ``df``, or None.

    With multiple files, footers are read on the executors. Partition columns encoded in directories
    under ``folder_name`` do not need to be stored in the files.
    """
    spark = df.sparkSession
    expected_types = dict(df.dtypes)
    paths = df.inputFiles()

    def get_type_name(arrow_type: pa.DataType) -> str:
        try:
            return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        except TypeError:
            return str(arrow_type)

    def get_schema_errors(file: str, content: bytes | None = None) -> str:
        schema = pq.read_schema(file if content is None else pa.BufferReader(content))
        relative_path = file.rpartition(folder_name)[2]
        errors = []
        for name, expected in expected_types.items():
            if name not in schema.names and f"/{name}=" not in relative_path:
                errors.append(f"column {name} is missing")
            elif (
                name in schema.names
                and (actual := get_type_name(schema.field(name).type)) != expected
            ):
                errors.append(f"column {name} is {actual}, not {expected}")
        return "; ".join(errors)

    def check_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(
                (get_schema_errors(**row) for row in batch.to_pylist()), pa.string()
            )
            yield pa.record_batch({"file": batch["file"], "problems": errors})

    if not paths:
        return None
    if not _arrow_can_open(paths[0]):
        binary_df = spark.read.format("binaryFile").load(list(map(unquote, paths)))
        files_df = binary_df.select(F.col("path").alias("file"), "content")
    elif len(paths) == 1:
        return (paths[0], errors) if (errors := get_schema_errors(paths[0])) else None
    else:
        files_df = spark.createDataFrame(pa.table({"file": paths})).repartition(
            len(paths) // _FILES_PER_TASK + 1
        )
    return (
        files_df.mapInArrow(check_files, "file string, problems string")
        .where("problems <> ''")
        .sort("file")
        .first()
    )


def _arrow_can_open(path: str) -> bool:
    """Return whether Arrow can read the footer directly. If not, Spark must load the whole file for it."""
    try:
        pq.read_schema(path)
    except (OSError, pa.ArrowInvalid):
        return False
    return True
