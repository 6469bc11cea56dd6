"""Streaming state management, with eviction that never changes results.

A batch reads and writes only the state of its own keys. Idle state is offloaded from Spark's state store to a workspace
table and looked up there if its key reappears. Idleness is measured in processing time, so no row is ever dropped as
late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    timestamp_millis,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from morrowcast.columns import DATE_COL, SERIES_COL, SERIES_DATE_KEY
from morrowcast.runtime import materialize, distribute_package, run_concurrently
from morrowcast.sources.store import Table
from morrowcast.sources.tables import to_ddl

type Handler = Callable[[DataFrame, str], None]

# Flags previously emitted rows that are included only to provide a series' history.
FROM_STATE_COLUMN = "remembered"

# Long enough for series state to span weekends and holidays, and for ID state to cover ordinary retries.
SERIES_STATE_TTL = timedelta(days=14)
ID_STATE_TTL = timedelta(days=1)

_ARRIVED, _ARRIVED_MS = "_arrived", "_arrived_ms"
_LEAVING, _HAS_PARKED = "_leaving", "_has_parked"

# Rows are buffered up to this size before being deduplicated.
_MAX_BUFFER_BYTES = 64 << 20

_TICKS_PER_TTL = 8

# Spark limits a stateful operator's Arrow batches by row count only, so each packed row must stay small.
_PACKED_CHUNK_BYTES = 4096


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], arrival: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, since a stateful operator would shuffle all duplicates of a hot key to one task."""

    def keep_first_per_key(record_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(record_batches)
        sorted_pdf = (
            combined.select([*keys, *arrival]).to_pandas().sort_values(list(arrival))
        )
        return combined.take(sorted_pdf.drop_duplicates(list(keys)).index.to_numpy())

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) > _MAX_BUFFER_BYTES:
            buffer = [keep_first_per_key(buffer)]
            if buffer[0].nbytes > _MAX_BUFFER_BYTES / 2:
                yield buffer.pop()
    if buffer:
        yield keep_first_per_key(buffer)


def _deduplicate_within_partitions(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    distribute_package(stream.sparkSession)
    return stream.mapInArrow(
        partial(_deduplicate_batches, keys=keys, arrival=()), stream.schema
    )


class _RowPacker:
    """Serializes a series' numeric rows as binary chunks of NumPy records.

    Around a stateful operator, Spark converts every column for every key, which costs far more than the operator
    itself. Null floats are encoded as NaN, and null integers as the dtype's maximum plus a separate null flag.
    """

    def __init__(self, schema: pa.Schema) -> None:
        dtypes = {
            field.name: field.type.to_pandas_dtype()
            for field in schema
            if field.name != SERIES_COL
        }
        self._schema = schema
        self._flags = {
            name: f"_no_{name}"
            for name, dtype in dtypes.items()
            if np.issubdtype(dtype, np.integer)
        }
        self.record = np.dtype(
            [*dtypes.items(), *((flag, bool) for flag in self._flags.values())]
        )

    def of(self, records: np.ndarray) -> list[bytes]:
        data = records.tobytes()
        chunk_size = (
            max(_PACKED_CHUNK_BYTES // self.record.itemsize, 1) * self.record.itemsize
        )
        return [
            data[start : start + chunk_size]
            for start in range(0, len(data), chunk_size)
        ]

    def records(self, chunks: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(bytearray().join(chunks), self.record)

    def pack(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Pack each series' rows into binary ``bundle`` chunks. Columns missing from ``rows`` default to 0."""
        records = np.zeros(len(rows), self.record)
        for name in set(rows.column_names) - {SERIES_COL}:
            values = rows[name]
            if name in self._flags:
                records[self._flags[name]] = values.is_null().to_numpy(
                    zero_copy_only=False
                )
                values = values.fill_null(np.iinfo(self.record[name]).max)
            records[name] = values.to_numpy(zero_copy_only=False)
        encoded_series = pc.dictionary_encode(rows[SERIES_COL], null_encoding="encode")
        series_codes = encoded_series.indices.to_numpy()
        end_offsets = np.bincount(series_codes).cumsum()
        series_chunks = [
            self.of(group)
            for group in np.split(
                records.take(series_codes.argsort(kind="stable")), end_offsets[:-1]
            )
        ]
        series_ids = encoded_series.dictionary.take(
            np.arange(len(series_chunks)).repeat(list(map(len, series_chunks)))
        )
        return pa.record_batch(
            {
                SERIES_COL: series_ids,
                "bundle": pa.array(chain.from_iterable(series_chunks), pa.binary()),
            }
        )

    def unpack(self, packed: pa.RecordBatch) -> pa.RecordBatch:
        records = self.records(packed["bundle"].to_pylist())
        record_counts = (
            pc.binary_length(packed["bundle"]).to_numpy() // self.record.itemsize
        )

        def unpack_column(name: str) -> pa.Array:
            if name == SERIES_COL:
                return packed[SERIES_COL].take(
                    np.arange(len(record_counts)).repeat(record_counts)
                )
            null_mask = (
                records[self._flags[name]].copy() if name in self._flags else None
            )
            return pa.array(records[name].copy(), mask=null_mask, from_pandas=True)

        return pa.record_batch(
            {name: unpack_column(name) for name in self._schema.names}
        )


def _with_batch_watermark(stream: DataFrame, idle: timedelta) -> DataFrame:
    """Add the batch timestamp to each row and set a watermark on it with a delay of ``idle``.

    The timestamp is rounded down to coarse ticks, because every watermark advance triggers an extra micro-batch.
    """
    delay_ms = max(idle // timedelta(milliseconds=1), _TICKS_PER_TTL)
    tick_ms = delay_ms // _TICKS_PER_TTL
    timestamped_df = stream.withColumn(
        _ARRIVED_MS, expr(f"unix_millis(current_timestamp()) DIV {tick_ms} * {tick_ms}")
    )
    timestamped_df = timestamped_df.withColumn(_ARRIVED, timestamp_millis(_ARRIVED_MS))
    return timestamped_df.withWatermark(_ARRIVED, f"{delay_ms} milliseconds")


def deduplicate_stream(
    stream: DataFrame,
    id_col: str,
    handler: Handler,
    seen_ids_table: Table,
    idle: timedelta = ID_STATE_TTL,
) -> tuple[DataFrame, Handler]:
    """Return a stream and batch handler that pass each ID to ``handler`` once, however late its duplicates arrive.

    The state store retains an ID for at least ``idle`` and at most about twice as long. Older IDs are looked up in
    ``seen_ids_table``, where file statistics let Spark skip files outside the batch's ID range.
    """

    def process_new_ids(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df.drop(_ARRIVED))
        batch_time_ms, min_id, max_id = batch_df.agg(
            F.max(_ARRIVED_MS), F.min(id_col), F.max(id_col)
        ).first()
        if seen_ids_table.exists:
            if batch_time_ms is None and not seen_ids_table.has_written(tag):
                return
            expired_ids = seen_ids_table.read().where(
                (col("held_until") <= batch_time_ms)
                & col(id_col).between(min_id, max_id)
            )
            batch_df = batch_df.join(expired_ids, id_col, "left_anti")
        expires_at = (
            col(_ARRIVED_MS) + max(idle // timedelta(milliseconds=1), 1)
        ).alias("held_until")
        new_ids = batch_df.select(id_col, expires_at).sortWithinPartitions(id_col)
        run_concurrently(
            seen_ids_table.spark,
            lambda: seen_ids_table.append(new_ids, tag),
            lambda: handler(batch_df.drop(_ARRIVED_MS), tag),
        )

    return (
        _with_batch_watermark(
            _deduplicate_within_partitions(stream, [id_col]), idle
        ).dropDuplicatesWithinWatermark([id_col]),
        process_new_ids,
    )


def with_series_history(
    stream: DataFrame,
    arrival: Sequence[str],
    merge: Callable[[np.ndarray], np.ndarray],
    value_cols: Sequence[str],
    n_days: int | None,
    idle: timedelta = SERIES_STATE_TTL,
) -> DataFrame:
    """Prepend each series' stored history to its new rows, so that batch operators can process it incrementally.

    ``merge`` receives NumPy records: the history, followed by the first new row of each day in ``arrival`` order, with
    dates as days since the Unix epoch. It returns the rows to keep, sorted by date, and may fill columns missing from
    the stream. The numeric ``value_cols`` of its last ``n_days`` rows are saved as state; other columns are 0 in
    history rows. A series with no new rows emits nothing.

    After ``idle`` without data, a series keeps only its last row in state, and ``merge`` must be able to resume from
    it. Batches must go through :func:`with_state_offload`, which stores the evicted rows and restores them as needed.
    """
    distribute_package(stream.sparkSession)
    epoch_day_df = stream.withColumn(DATE_COL, unix_date(DATE_COL))
    state_cols = [DATE_COL, *value_cols]
    flag_types = dict.fromkeys((FROM_STATE_COLUMN, _LEAVING, _HAS_PARKED), "boolean")
    column_types = (
        dict.fromkeys(value_cols, "double") | dict(epoch_day_df.dtypes) | flag_types
    )
    packer = _RowPacker(to_arrow_schema(StructType.fromDDL(to_ddl(column_types))))
    packed_schema = to_ddl({SERIES_COL: column_types[SERIES_COL], "bundle": "binary"})
    state_dtype = np.dtype([(name, float) for name in state_cols])

    def keep_first_per_date(rows: np.ndarray) -> np.ndarray:
        order = (
            np.lexsort([rows[name] for name in reversed(arrival)])
            if arrival
            else np.arange(len(rows))
        )
        _, first_indices = np.unique(rows[DATE_COL].take(order), return_index=True)
        return rows.take(order.take(np.sort(first_indices)))

    def pack_output(key: tuple, rows: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({SERIES_COL: key[0], "bundle": packer.of(rows)})

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes, offloaded_through = state.get if state.exists else (b"", None)
        state_records = np.frombuffer(state_bytes, state_dtype)
        history = np.zeros(len(state_records), packer.record)
        history[state_cols], history[FROM_STATE_COLUMN] = state_records, True
        if state.hasTimedOut:
            state.update((state_records[-1:].tobytes(), int(history[DATE_COL][-1])))
            history[_LEAVING] = True
            yield pack_output(key, history)
            return
        new_bytes = b""
        for batch in batches:
            new_bytes = keep_first_per_date(
                packer.records([new_bytes, *batch["bundle"]])
            ).tobytes()
        combined = packer.records([history.tobytes(), new_bytes])
        combined[_HAS_PARKED] = offloaded_through is not None
        merged = merge(combined)
        recent = merged[-(n_days or len(merged)) :][state_cols].astype(state_dtype)
        if (
            offloaded_through is not None
            and len(recent) == n_days
            and recent[DATE_COL][0] >= offloaded_through
        ):
            offloaded_through = None
        state.update((recent.tobytes(), offloaded_through))
        state.setTimeoutTimestamp(int(batch[_ARRIVED_MS].iat[0]))
        if not merged[FROM_STATE_COLUMN].all():
            yield pack_output(key, merged)

    packed_df = epoch_day_df.mapInArrow(
        lambda batches: map(
            packer.pack, _deduplicate_batches(batches, SERIES_DATE_KEY, arrival)
        ),
        packed_schema,
    )
    stateful_df = (
        _with_batch_watermark(packed_df, idle)
        .groupBy(SERIES_COL)
        .applyInPandasWithState(
            update_state,
            packed_schema,
            "days binary, parked_through int",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    unpacked_df = stateful_df.mapInArrow(
        lambda batches: map(packer.unpack, batches), to_ddl(column_types)
    )
    return unpacked_df.withColumn(DATE_COL, date_from_unix_date(DATE_COL))


def with_state_offload(
    handler: Handler, offload_table: Table, output_table: Table
) -> Handler:
    """Wrap ``handler`` to offload and restore idle series' state in batches from :func:`with_series_history`.

    ``handler`` sees the rows as if nothing had been evicted. Empty batches are skipped once ``output_table`` exists.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df)
        n_rows, n_evicted, n_resumed = batch_df.agg(
            count("*"), count_if(_LEAVING), count_if(_HAS_PARKED)
        ).first()
        if n_evicted:
            offload_table.append(
                batch_df.where(_LEAVING).sortWithinPartitions(SERIES_COL), tag
            )
        active_df = batch_df.where(f"NOT {_LEAVING}")
        if n_resumed:
            restored_df = offload_table.read().join(
                batch_df.where(_HAS_PARKED).select(SERIES_COL).distinct(),
                SERIES_COL,
                "left_semi",
            )
            active_df = active_df.unionByName(
                restored_df.dropDuplicates(SERIES_DATE_KEY).join(
                    active_df, SERIES_DATE_KEY, "left_anti"
                )
            )
        if n_rows > n_evicted or not output_table.exists:
            handler(active_df.drop(_LEAVING, _HAS_PARKED), tag)

    return process_batch


def advancing(rows: np.ndarray) -> np.ndarray:
    """Append-only merge function: keep only rows dated after all preceding rows, so history is never revised."""
    dates = rows[DATE_COL]
    return rows.compress(np.append(True, dates[1:] > np.maximum.accumulate(dates)[:-1]))
