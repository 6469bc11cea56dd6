"""DataFrame and Arrow utilities shared by the corpus operators."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowcast.runtime import distribute_package

BATCH_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 1_000_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null texts become empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise joins fall back to a shuffle.

    Expects a materialized DataFrame with narrow, fixed-width rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def slice_by_bytes(
    batch: pa.RecordBatch, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``target_bytes`` of string data, so memory use is independent of batch size."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // target_bytes, return_index=True
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts.tolist(), batch.num_rows])
    )


def _release_unused_memory() -> None:
    """Return unused allocator memory to the OS. Workers are reused, so it would otherwise be held in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_arrow_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's non-empty, size-limited batches.

    ``partition_fn`` must yield sequences of columns in ``schema`` order.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_column(column: Sequence, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(
            chunk for batch in batches for chunk in slice_by_bytes(batch)
        ):
            yield pa.record_batch(
                [
                    cast_column(*pair)
                    for pair in zip(columns, arrow_schema, strict=True)
                ],
                schema=arrow_schema,
            )
            pa.default_memory_pool().release_unused()
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_arrow_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_arrow_partitions``, but ``batch_fn`` maps each batch to output columns independently."""
    return map_arrow_partitions(df, lambda batches: map(batch_fn, batches), schema)
