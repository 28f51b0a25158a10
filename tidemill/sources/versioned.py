"""Versioned Parquet tables with atomic writes.

A plain Parquet table cannot be overwritten by a query that reads it. Each write here goes to a new version
directory and is committed only once Spark writes the `_SUCCESS` marker, so an interrupted job leaves the
table unchanged. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.operators.distribution import estimate_size_bytes
from tidemill.sources import filesystem

_FULL, _CHANGES = "full", "changes"

_COMPACTION_RATIO = 0.25
_UPSERTS_PER_SIZE_CHECK = 8


def _parse_version(folder: str) -> int:
    return int(folder.rsplit("/", 1)[-1].split("-")[0])


class VersionedTable:
    """A table updated by full overwrite. Earlier versions are retained for active readers and rollback."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._current_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        self._write(df, _FULL, self._current_folders())

    def superseded_folders(self) -> list[str]:
        """List the obsolete version directories, which can be deleted once no reader needs them."""
        base_version = min(map(_parse_version, self._current_folders()), default=0)
        all_folders = filesystem.glob_paths(
            self.spark, f"{self.path}/[0-9]*-{{{_FULL},{_CHANGES}}}"
        )
        return [
            folder for folder in all_folders if _parse_version(folder) < base_version
        ]

    def _current_folders(self) -> list[str]:
        """List the directories of the latest full snapshot and subsequent change sets, oldest first."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        base_index = max(
            (index for index, folder in enumerate(folders) if folder.endswith(_FULL)),
            default=0,
        )
        return folders[base_index:]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(
                f"No version of the table {self.path} has been written."
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)

    def _write(
        self, df: DataFrame, version_type: str, current_folders: list[str]
    ) -> str:
        version = _parse_version(current_folders[-1]) + 1 if current_folders else 0
        folder = f"{self.path}/{version:010d}-{uuid.uuid4().hex[:8]}-{version_type}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        self._schema = df.schema
        return folder


class KeyedTable(VersionedTable):
    """A merge-on-read table whose upsert cost scales with the changed rows rather than the table size.

    `merge` reduces any mix of stored and changed rows to the current state. It must be idempotent with
    respect to duplicate changes, so that replaying a batch is safe. Change sets are compacted into a new
    full snapshot once they reach a significant fraction of the table size, which bounds write
    amplification, or once `max_pending` of them have accumulated.

    To bound storage use in a long-running stream, directories written by this instance are deleted one
    compaction after they are superseded, which gives active readers time to finish. Directories from
    earlier runs are never deleted here; `superseded_folders` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 1000,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.max_pending = max_pending
        self._own_folders: list[str] = []

    def read(self) -> DataFrame:
        """Read the current snapshot, merging in any pending changes."""
        folders = self._current_folders()
        df = self._read(folders)
        return df if folders[-1].endswith(_FULL) else self.merge(df)

    def upsert(self, changes: DataFrame) -> None:
        """Merge `changes` into the table."""
        folders = self._current_folders()
        if not folders:
            self._own_folders.append(self._write(self.merge(changes), _FULL, folders))
        elif not self._is_due_for_folding(*folders):
            self._own_folders.append(self._write(changes, _CHANGES, folders))
        else:
            self._own_folders.append(
                self._write(
                    self.merge(self._read(folders).unionByName(changes)), _FULL, folders
                )
            )
            while _parse_version(self._own_folders[0]) < _parse_version(folders[0]):
                filesystem.remove_temp_folder(self.spark, self._own_folders.pop(0))

    def _is_due_for_folding(self, base_folder: str, *change_folders: str) -> bool:
        if len(change_folders) >= self.max_pending:
            return True
        if not change_folders or len(change_folders) % _UPSERTS_PER_SIZE_CHECK:
            return False
        return estimate_size_bytes(
            self._read(change_folders)
        ) >= _COMPACTION_RATIO * estimate_size_bytes(self._read([base_folder]))
