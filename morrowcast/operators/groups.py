"""Helpers for applying NumPy functions to groups of bounded size, such as the daily rows of a series.

A ``step`` function receives Arrow tables and yields chunks: mappings from output column names to arrays, or to
scalars that are repeated for every row. The group keys are added to every output row, and NaN is converted to null.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.functions.numeric import to_double_array
from morrowcast.learners.sample import Block, batch_by_size
from morrowcast.runtime import distribute_package, repartition_for_compute

Chunk = Mapping[str, Any]
_ARRAY_TYPES = (np.ndarray, pa.Array, pa.ChunkedArray)


def pack_features(
    rows: DataFrame, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select only what a model step needs: series, date, ``extra_cols`` and the features packed into an array ``x``."""
    return rows.select(
        SERIES_COL, DATE_COL, *extra_cols, to_double_array(features).alias("x")
    )


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a 2D NumPy array."""
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), -1)
    )


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a 2D NumPy array to an Arrow list array; the inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows, buffering one at a time. The last may be shorter."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= n_rows:
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer:
        yield buffer


def to_sorted_block(table: pa.Table, block_id: int = 0) -> Block:
    """Convert packed rows to a block, sorted by date and series so that the order is deterministic."""
    return to_block(
        table.sort_by([(DATE_COL, "ascending"), (SERIES_COL, "ascending")]), block_id
    )


def to_block(table: pa.Table, block_id: int = 0) -> Block:
    """Convert packed rows to a block in their existing order, including ``label`` and ``key`` if present."""
    key = table["key"].to_numpy() if "key" in table.column_names else None
    has_label = "label" in table.column_names
    label = (
        table["label"].to_numpy().astype(float)
        if has_label
        else np.full(table.num_rows, np.nan)
    )
    return Block(
        table[DATE_COL].cast(pa.int32()).to_numpy(),
        label,
        to_matrix(table["x"]),
        block_id,
        key,
    )


def table_to_chunk(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Convert an Arrow table to a mapping from column names to arrays."""
    return dict(zip(table.column_names, table.columns))


def create_series_rng(seed: int, table: pa.Table) -> np.random.Generator:
    """Create a random generator determined only by ``seed`` and the table's series ID."""
    return np.random.default_rng([seed, table[SERIES_COL][0].as_py() % 2**64])


def chunks_to_table(chunks: Iterable[Chunk], schema: pa.Schema) -> pa.Table:
    """Concatenate the chunks into one Arrow table, cast to ``schema``."""

    def to_arrow_column(
        value: Any, data_type: pa.DataType, length: int
    ) -> pa.Array | pa.ChunkedArray:
        if isinstance(value, np.ndarray):
            value = pa.array(value, from_pandas=True)
        if isinstance(value, _ARRAY_TYPES):
            return value.cast(data_type)
        return pa.repeat(pa.scalar(value, data_type, from_pandas=True), length)

    def to_arrow_table(chunk: Chunk) -> pa.Table:
        length = next(
            (len(value) for value in chunk.values() if isinstance(value, _ARRAY_TYPES)),
            1,
        )
        return pa.table(
            [
                to_arrow_column(chunk[field.name], field.type, length)
                for field in schema
            ],
            schema=schema,
        )

    return pa.concat_tables(
        [schema.empty_table(), *map(to_arrow_table, chunks)]
    ).combine_chunks()


def _build_output_schema(
    rows: DataFrame, carried: Sequence[str], added: str
) -> StructType:
    input_schema = rows.schema
    return StructType(
        [*(input_schema[name] for name in carried), *StructType.fromDDL(added)]
    ).toNullable()


def _add_group_keys(
    keys: Sequence[str], group_key: tuple[pa.Scalar, ...], chunks: Iterable[Chunk]
) -> Iterable[Chunk]:
    key_values = {name: value.as_py() for name, value in zip(keys, group_key)}
    return ({**key_values, **chunk} for chunk in chunks)


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], Iterable[Chunk]],
    added: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``step`` to each group. The output has the keys, the ``carried`` columns and those in the ``added`` DDL."""
    distribute_package(rows.sparkSession)
    output_schema = _build_output_schema(rows, [*keys, *carried], added)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return chunks_to_table(_add_group_keys(keys, key, step(table)), arrow_schema)

    return (
        repartition_for_compute(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


@contextmanager
def placed(
    rows: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> Iterator[DataFrame]:
    """Repartition ``rows`` by ``keys`` and persist to disk, for reuse as the right side of :func:`per_pair` calls.

    If an executor is lost, its partitions are recomputed from ``rows``.
    """
    persisted_df = repartition_for_compute(
        rows, *keys, tasks_per_core=tasks_per_core
    ).persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only relies on a cached table's partitioning once the cache is materialized.
        persisted_df.count()
        yield persisted_df
    finally:
        persisted_df.unpersist()


def per_pair(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table, pa.Table], Iterable[Chunk]],
    added: str,
    carried: Sequence[str] = (),
    tasks_per_core: int = 1,
    is_placed: bool = False,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``step`` to each ``left`` group and its matching, possibly empty, ``right`` group.

    Unlike a join, this sends a large right row, such as a model, once per group rather than once per left row. Set
    ``is_placed`` if ``right`` comes from :func:`placed` with the same keys and task count; only ``left`` is then shuffled.
    """
    distribute_package(left.sparkSession)
    output_schema = _build_output_schema(left, [*keys, *carried], added)
    arrow_schema = to_arrow_schema(output_schema)

    def process_cogroup(
        key: tuple[pa.Scalar, ...], left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        return chunks_to_table(
            (
                _add_group_keys(keys, key, step(left_table, right_table))
                if left_table.num_rows
                else []
            ),
            arrow_schema,
        )

    # Re-alias the right side's columns to avoid ambiguous references when both sides derive from the same DataFrame.
    aliased_df = right.toDF(*right.columns)
    left_df = repartition_for_compute(left, *keys, tasks_per_core=tasks_per_core)
    right_df = (
        aliased_df
        if is_placed
        else repartition_for_compute(aliased_df, *keys, tasks_per_core=tasks_per_core)
    )
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, output_schema)
    )


def apply_per_cogroup_batch(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    step: Callable[[list[tuple[pa.Table, pa.Table]]], Iterable[Iterable[Chunk]]],
    added: str,
    carried: Sequence[str] = (),
    tasks_per_core: int = 1,
    is_placed: bool = False,
    load_rows: int = 0,
    left_weight: int = 1,
) -> DataFrame:
    """Like :func:`per_pair`, but pass a task's cogroups to ``step`` in batches of about ``load_rows`` rows (singly if 0).

    ``step`` yields the chunks of each cogroup in order and can share work across them. Batching adds no shuffle.
    Each ``left`` row counts as ``left_weight`` rows toward the batch size.
    """
    apply_cogrouped = partial(
        per_pair, left, right, keys, tasks_per_core=tasks_per_core, is_placed=is_placed
    )
    if not load_rows:
        return apply_cogrouped(
            lambda *cogroup: chain.from_iterable(step([cogroup])), added, carried
        )
    output_schema = _build_output_schema(left, [*keys, *carried], added)
    arrow_schema = to_arrow_schema(output_schema)

    def serialize_cogroup(*cogroup: pa.Table) -> list[Chunk]:
        return [{"pair": pickle.dumps(cogroup)}]

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cogroups = (
            pickle.loads(payload.as_buffer())
            for record_batch in record_batches
            for payload in record_batch["pair"]
        )
        for batch in batch_by_size(
            cogroups,
            lambda cogroup: left_weight * len(cogroup[0]) + len(cogroup[1]),
            load_rows,
        ):
            for (left_table, _), chunks in zip(batch, step(batch), strict=True):
                yield from chunks_to_table(
                    _add_group_keys(
                        keys, tuple(left_table[name][0] for name in keys), chunks
                    ),
                    arrow_schema,
                ).to_batches()

    return apply_cogrouped(serialize_cogroup, "pair binary").mapInArrow(
        process_partition, output_schema
    )
