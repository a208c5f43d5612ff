"""A versioned Parquet table that supports reads during writes and tolerates interrupted jobs."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lacuna.sources import files

_COMMIT_MARKER = "_FINISHED"


def merge_by(
    key_cols: Sequence[str], agg_func: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``merge`` function that groups by ``key_cols`` and applies ``agg_func`` to all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name in df.columns if name not in key_cols)
        )

    return merge


class _VersionFolder(NamedTuple):
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as folders of changes, each named after the version range it covers.

    A folder is visible only once it has a commit marker, so readers never see partial writes and
    rewriting a version after a failure is idempotent. Reads apply ``merge``, an associative
    aggregation by the table's key; without one, the table is append-only.

    Every ``fan_in`` folders that span the same number of versions are compacted into one, so write
    amplification is logarithmic. Superseded folders are retained for readers that still use them.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    fan_in: int = 16

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max((folder.last for folder in self._current_folders()), default=None)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        return self._read(self._current_folders())

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` into the table, writing only the incoming rows. Versions are sequential from 0."""
        self._write(self.merge(df), version, version)
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            self._fold(version + 1 - span, version)

    def _fold(self, first_version: int, last_version: int) -> None:
        folders = [
            folder
            for folder in self._current_folders()
            if folder.first >= first_version
        ]
        if len(folders) > 1:
            self._write(self._read(folders), first_version, last_version)

    def _read(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
        return self.merge(df) if len(folders) > 1 else df

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> None:
        folder = posixpath.join(self.path, f"{first_version:010d}-{last_version:010d}")
        df.write.parquet(folder, mode="overwrite")
        files.touch(self.spark, posixpath.join(folder, _COMMIT_MARKER))

    def _current_folders(self) -> list[_VersionFolder]:
        """List the committed folders that have not been superseded by compaction."""
        committed = []
        for marker in files.glob_paths(
            self.spark, posixpath.join(self.path, "[0-9]*-[0-9]*", _COMMIT_MARKER)
        ):
            path = posixpath.dirname(marker)
            committed.append(
                _VersionFolder(*map(int, posixpath.basename(path).split("-")), path)
            )
        current = []
        for folder in sorted(
            committed, key=lambda folder: (folder.first, -folder.last)
        ):
            if not current or folder.first > current[-1].last:
                current.append(folder)
        return current
