"""Compute checksums and byte-for-byte copies of files of any size on the executors.

Spark reads a small file as a single binary value. These values are limited to 2 GB and cause memory pressure well
before that, so larger files are streamed in chunks within a task. Both paths produce the same checksums and copies.

Spark's writers cannot set file names or preserve exact bytes, so tasks write and stream through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, sha2

from morrowcast.columns import SERIES_COL
from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.runtime import distribute_package, get_task_count
from morrowcast.sources.folders import Folder

MAX_IN_MEMORY_BYTES = 64 << 20
HEAD_BYTES = 1 << 20

_CHUNK_BYTES = 4 << 20
_FILE_SUMMARY_TYPE = pa.struct(
    {"length": pa.int64(), "head": pa.binary(), "sha256": pa.string()}
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def arrow_finds(uri: str) -> bool:
    """Return whether Arrow can access a file listed by Spark.

    Arrow supports fewer file systems and does not share Spark's credentials.
    """
    try:
        filesystem, file_path = _resolve_filesystem(uri)
        return filesystem.get_file_info(file_path).is_file
    except (OSError, pa.ArrowException):
        return False


def read_parquet_file(uri: str) -> pa.Table:
    """Read one of a table's ``inputFiles`` from within a task."""
    filesystem, file_path = _resolve_filesystem(uri)
    with filesystem.open_input_file(file_path) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def _read_chunks(path: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks. ``path`` is an unescaped URI, as listed by Spark."""
    uri_prefix, raw_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(/.*)", path, re.DOTALL
    ).groups()
    filesystem, file_path = _resolve_filesystem(uri_prefix + quote(raw_path))
    with filesystem.open_input_stream(file_path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _summarize_files(paths: pa.Array) -> pa.Array:
    summaries = []
    for path in paths.to_pylist():
        length, head, digest = 0, b"", hashlib.sha256()
        for chunk in _read_chunks(path):
            length = length + len(chunk)
            head = head + chunk[: HEAD_BYTES - len(head)]
            digest.update(chunk)
        summaries.append((length, head, digest.hexdigest()))
    return pa.array(summaries, _FILE_SUMMARY_TYPE)


def with_checksums(
    files: DataFrame, max_in_memory_bytes: int = MAX_IN_MEMORY_BYTES
) -> DataFrame:
    """Replace each file's ``content`` with its ``length``, ``sha256`` and ``head`` (the first 1 MiB).

    If ``files`` has ``path`` and ``length`` columns, files larger than ``max_in_memory_bytes`` are streamed.
    """
    metadata_cols = files.drop("length", "content").columns
    summary_cols = to_aliased_columns(
        length="bigint(octet_length(content))",
        head=f"substring(content, 1, {HEAD_BYTES})",
        sha256="sha2(content, 256)",
    )
    if not {"path", "length"} <= set(files.columns):
        return files.select(*metadata_cols, *summary_cols)
    distribute_package(files.sparkSession)
    streamed_summary = arrow_udf(
        _summarize_files, "struct<length: bigint, head: binary, sha256: string>"
    )("path")
    large_files = files.filter(col("length") > max_in_memory_bytes).select(
        *metadata_cols, streamed_summary.alias("summary")
    )
    return (
        files.filter(col("length") <= max_in_memory_bytes)
        .select(*metadata_cols, *summary_cols)
        .union(large_files.select(*metadata_cols, "summary.*"))
    )


def _write_atomically(
    files: DataFrame, folder: str, get_chunks: Callable[[dict], Iterable[bytes]]
) -> None:
    """Write each file to a temporary path and rename it once it is complete and matches its ``sha256``, if given.

    A failed or retried task therefore never leaves a partial file at the final path.
    """
    distribute_package(files.sparkSession)
    uri = Folder(files.sparkSession, folder).make()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for file in batch.to_pylist():
                partition_dir = posixpath.join(root, f"{SERIES_COL}={file[SERIES_COL]}")
                temp_path = posixpath.join(partition_dir, f"_draft-{uuid.uuid4().hex}")
                digest = hashlib.sha256()
                filesystem.create_dir(partition_dir)
                with filesystem.open_output_stream(temp_path) as stream:
                    for chunk in get_chunks(file):
                        stream.write(chunk)
                        digest.update(chunk)
                if file.get("sha256") in (None, digest.hexdigest()):
                    filesystem.move(
                        temp_path,
                        posixpath.join(partition_dir, posixpath.basename(file["name"])),
                    )
                else:
                    filesystem.delete_file(temp_path)
            yield batch.select(["name"])

    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``<folder>/series_id=<n>/<name>``."""
    _write_atomically(
        files.select(SERIES_COL, "name", "content"),
        folder,
        lambda file: [file["content"]],
    )


def copy_files(
    files: DataFrame,
    files_to_copy: DataFrame,
    folder: str,
    max_in_memory_bytes: int = MAX_IN_MEMORY_BYTES,
) -> None:
    """Copy the listed ``files`` whose ``path`` appears in ``files_to_copy`` to ``<folder>/series_id=<n>/<name>``.

    Files that no longer match the expected ``sha256`` are skipped.
    """
    small_files = files.filter(col("length") <= max_in_memory_bytes).withColumn(
        "sha256", sha2("content", 256)
    )
    write_files(small_files.join(files_to_copy, ["path", "sha256"]), folder)
    large_files = (
        files.filter(col("length") > max_in_memory_bytes)
        .select(SERIES_COL, "path")
        .join(files_to_copy, "path")
    )
    # These rows are tiny, so without a repartition Spark would run all of the copies in a single task.
    _write_atomically(
        large_files.repartition(get_task_count(files.sparkSession)),
        folder,
        lambda file: _read_chunks(file["path"]),
    )
