"""Export DataFrames as plain files at fixed paths, for consumers that do not use this library."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from morrowcast.sources.folders import Folder, RunOwnedFolder
from morrowcast.sources.formats import load, create_writer

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_DIR = "_superseded"

# The staging folder is private, so tasks can commit their files directly. The success marker is written later.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def export_files(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Replace the export at ``path`` with ``rows`` and return a DataFrame that reads the written files.

    Tasks write to a sibling staging folder, which is renamed to ``path`` once complete. The target therefore never
    mixes files from two exports and contains ``_SUCCESS`` only while the export is complete, even on file systems
    without atomic directory renames. The previous export is archived under a sibling ``_superseded/`` folder.
    Unrelated files in the target are preserved.
    """
    spark, (parent_path, name) = rows.sparkSession, posixpath.split(path.rstrip("/"))
    parent = Folder(spark, parent_path)
    target = Folder(spark, path)
    staging = RunOwnedFolder(spark, parent_path, "_draft")
    archive_path = f"{SUPERSEDED_DIR}/{name}-{uuid.uuid4().hex}"
    unrelated_files = []
    try:
        create_writer(rows, file_format).options(**_TASK_COMMIT_OPTIONS).save(
            staging.path
        )
        if parent.has(name):
            unrelated_files = [
                file_name
                for file_name in target.names("*")
                if not file_name.startswith(("part-", SUCCESS_MARKER))
            ]
            if target.has(SUCCESS_MARKER):
                target.move(SUCCESS_MARKER, f"{SUCCESS_MARKER}-until-{staging.name}")
            parent.move(name, archive_path)
        parent.move(staging.name, name)
    finally:
        staging.remove()
    for file_name in unrelated_files:
        parent.move(f"{archive_path}/{file_name}", f"{name}/{file_name}")
    target.create(SUCCESS_MARKER, b"")
    return load(spark, [path], file_format, rows.schema)
