"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def describe(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the full path, modification time and total bytes of a file or directory, for change detection."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return status.getPath().toString(), status.getModificationTime(), size


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path).close()


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named temporary directory under ``parent`` that is deleted on application exit."""
    file_system, scratch_dir = _resolve(
        spark, posixpath.join(parent, f"scratch-{uuid.uuid4().hex}")
    )
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    return scratch_dir.toString()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
