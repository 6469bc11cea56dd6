"""Versioned output tables with atomic commits, safe against interrupted or retried jobs.

Spark's built-in ``overwrite`` deletes before it writes, and ``append`` duplicates rows on retry. Here each write goes
to a new subfolder and is committed by a small manifest listing the subfolders that make up the table. Readers use the
latest manifest, so they never see a partial write. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from morrowcast.operators.dedupe import keep_latest
from morrowcast.sources.folders import Folder, RunOwnedFolder
from morrowcast.sources.formats import load, create_writer

_WRITE_ID_COLUMN = "_written_in"

# Compaction merges this many subfolders into one when they all contain the same number of writes.
FAN_IN = 8


class Table:
    """A versioned Parquet, JSON Lines or CSV table.

    Writes accept an optional ``tag``, such as a batch ID, as an idempotency key: a write with the same tag as the
    previous one is a no-op. Appends and upserts write only the new rows. Tiered compaction limits the number of
    subfolders and rewrites each row once for every ``FAN_IN``-fold increase in the number of writes.

    Subfolders written by this instance are deleted once they have been superseded for ``keep_versions`` versions.
    Subfolders from earlier runs are never deleted; any not listed in :attr:`folders` can be cleaned up externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._keep_versions = keep_versions
        self._notes = Folder(spark, f"{path}/_versions")
        self._last_listed: dict[RunOwnedFolder, int] = {}

    @property
    def version(self) -> int:
        """Number of committed writes. Finds the latest manifest by exponential search to avoid a directory listing."""
        version, step = 0, 1
        while step:
            found = self._notes.has(f"{version + step:08d}.json")
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        return version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """Paths of the data folders in the current table version."""
        return [f"{self.path}/{name}" for name in self._note()["folders"]]

    def has_written(self, tag: str | None) -> bool:
        return tag is not None and self._note()["tag"] == tag

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. If ``schema`` is given, a missing table reads as empty instead of raising."""
        manifest = self._note()
        if schema is None and manifest["schema"] is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if manifest["keys"]:
            return self._resolved(manifest, manifest["folders"]).drop(_WRITE_ID_COLUMN)
        return self._load(
            manifest["folders"], schema or StructType.fromJson(manifest["schema"])
        )

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. This is the only write mode for partitioned tables."""
        if not self.has_written(tag):
            self._commit(
                {
                    "folders": [self._write(df, partition_by)],
                    "schema": df.schema.jsonValue(),
                    "tag": tag,
                }
            )
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` and return only the appended rows, read back from storage."""
        self._add(df, tag)
        return self._load(self._note()["folders"][-1:], df.schema)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        arrival: Sequence[str] = (),
        tag: str | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``. Readers see the latest row per key, ordered by ``arrival`` and then write ID."""
        latest_df = keep_latest(
            df.withColumn(_WRITE_ID_COLUMN, lit(self.version + 1)),
            keys,
            *arrival,
            _WRITE_ID_COLUMN,
        )
        self._add(latest_df, tag, keys=list(keys), arrival=list(arrival))

    def _add(self, df: DataFrame, tag: str | None, **metadata: list[str]) -> None:
        if self.has_written(tag):
            return
        manifest = self._note()
        folders = manifest["folders"]
        write_counts = manifest["writes"]
        while len(write_counts) >= FAN_IN and write_counts[-FAN_IN] == write_counts[-1]:
            folders[-FAN_IN:] = [
                self._write(self._resolved(manifest, folders[-FAN_IN:]))
            ]
            write_counts[-FAN_IN:] = [FAN_IN * write_counts[-1]]
        folders.append(self._write(df))
        write_counts.append(1)
        # Merge with the existing schema so compaction does not drop columns present only in earlier writes.
        existing_fields = (
            StructType.fromJson(manifest["schema"]) if manifest["schema"] else []
        )
        schema = StructType(
            list(
                {field.name: field for field in (*existing_fields, *df.schema)}.values()
            )
        )
        self._commit(manifest | metadata | {"schema": schema.jsonValue(), "tag": tag})

    def _resolved(self, manifest: dict, folders: list[str]) -> DataFrame:
        df = self._load(folders, StructType.fromJson(manifest["schema"]))
        return (
            keep_latest(df, manifest["keys"], *manifest["arrival"], _WRITE_ID_COLUMN)
            if manifest["keys"] and len(folders) > 1
            else df
        )

    def _note(self) -> dict:
        version = self.version
        manifest = (
            json.loads(self._notes.read(f"{version:08d}.json"))
            if version
            else {"folders": []}
        )
        return {
            "schema": None,
            "tag": None,
            "keys": [],
            "arrival": [],
            "writes": [1] * len(manifest["folders"]),
        } | manifest

    def _load(self, folders: list[str], schema: StructType | str) -> DataFrame:
        return load(
            self.spark,
            [f"{self.path}/{name}" for name in folders],
            self._format,
            schema,
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version = self.version + 1
        folder = RunOwnedFolder(self.spark, self.path, f"v{version:08d}")
        if self._keep_versions is not None:
            self._last_listed[folder] = version
        create_writer(df, self._format).save(
            folder.path, partitionBy=list(partition_by) or None
        )
        return folder.name

    def _commit(self, manifest: dict) -> None:
        version = self.version + 1
        self._notes.create(f"{version:08d}.json", json.dumps(manifest).encode())
        for folder, last_referenced_version in list(self._last_listed.items()):
            if folder.name in manifest["folders"]:
                self._last_listed[folder] = version
            elif version - last_referenced_version > self._keep_versions:
                folder.remove()
                del self._last_listed[folder]
