"""Versioned outputs with atomic commits.

An output is a folder of numbered versions. A writer populates a new subfolder and then adds a
completion marker; readers use the latest complete version. As a result, an interrupted job leaves
the previous version current, a job can read the table it replaces, and no version is ever deleted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.sources.filesystem import (
    list_folders_containing,
    move_folders,
    remove_folder,
    touch,
)

_COMPLETE = "_COMPLETE"
_VERSION_GLOB = f"v{'[0-9]' * 10}-{'[0-9a-f]' * 8}"


class VersionedOutput:
    """Manages the versions of one output on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark

    def folders(self) -> list[str]:
        """List complete folders in version order. Concurrent writers may share a version number."""
        names = list_folders_containing(
            self._spark, f"{self.location}/v[0-9]*-*/{_COMPLETE}"
        )
        return [f"{self.location}/{name}" for name in names]

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each version (below ``before``, if given) to one complete folder, oldest first."""
        folders: dict[int, str] = {}
        for folder in self.folders():
            version = int(folder.rpartition("/v")[2].partition("-")[0])
            if before is None or version < before:
                folders.setdefault(version, folder)
        return folders

    def current(self) -> str:
        """Return the folder of the latest complete version."""
        folders = self.versions()
        if not folders:
            raise FileNotFoundError(f"No complete output in {self.location}")
        return folders[max(folders)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder = f"{self.location}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield folder
        touch(self._spark, f"{folder}/{_COMPLETE}")

    @contextmanager
    def sole_version(self) -> Iterator[str]:
        """Like :meth:`new_version`, for outputs whose external consumers read the entire folder.

        After the commit, all other versions are archived to ``<location>-superseded``. If the block
        fails, its partial output is removed and the previous version remains current.
        """
        with self.new_version() as folder:
            try:
                yield folder
            except BaseException:
                remove_folder(self._spark, folder)
                raise
        version_glob = f"{self.location}/{_VERSION_GLOB}"
        archive_dir = f"{self.location}-superseded"
        move_folders(
            self._spark, version_glob, archive_dir, but=folder.rpartition("/")[2]
        )


def publish(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as the next version of a Parquet table and read them back."""
    spark = rows.sparkSession
    with VersionedOutput(spark, location).new_version() as folder:
        rows.write.partitionBy(*partition_by).parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    return stored.select(*rows.columns) if partition_by else stored


def append(rows: DataFrame, location: str) -> DataFrame:
    """Append the rows to a Parquet table spanning all complete folders and return the table."""
    output = VersionedOutput(rows.sparkSession, location)
    with output.new_version() as folder:
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(*output.folders())


def read_published(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a table written by :func:`publish`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(VersionedOutput(spark, location).current())
