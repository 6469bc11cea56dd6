"""Pack documents into fixed-length training sequences, with little padding and no unnecessary splits.

Documents are split into chunks, and only the histogram of chunk lengths is collected to the driver. ``cutting_stock``
turns it into packing patterns, and each chunk is assigned a sequence by its rank among chunks of the same length. When
some lengths fit no pattern well, the emptiest sequences are dropped and their chunks are split to fill the largest gaps
in the others.

The token ids are larger than the texts, so they are written once and not moved; only lengths and ranks are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from morrowcast.llm.cutting_stock import solve_cutting_stock
from morrowcast.llm.frames import map_arrow_batches, select_texts
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices
from morrowcast.llm.tokenizing import TokenizerSpec
from morrowcast.operators.ordered import with_running_sum
from morrowcast.runtime import distribute_package
from morrowcast.sources.raw_files import arrow_finds, read_parquet_file
from morrowcast.sources.scratch import ScratchSpace

SEQUENCE_TOKENS = 4096
MAX_PADDING = 0.001

_RANKS_PER_FILE = 1 << 18
_PLACEMENT_COLS = ("skip", "length", "sequence_id", "offset")


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerSpec, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row and, if it exceeds ``capacity``, split it into full-length chunks and one remainder.

    Returns ``doc_id``, the chunk's ``start`` and ``length`` in tokens, ``doc_tokens`` and the chunk's ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only the EOS token. Duplicate rows and rows with a null
    id are included; other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> tuple:
        ids = tokenizer.encode(batch["text"])
        chunk_counts = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = run_indices(np.zeros_like(chunk_counts), chunk_counts) * capacity
        doc_lengths = ids.lengths[doc_idx]
        lengths = np.minimum(doc_lengths - starts, capacity)
        chunks = RaggedArray(ids.values.astype("<u4"), lengths_to_offsets(lengths))
        return (
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            doc_lengths,
            chunks.to_binary(),
        )

    return map_arrow_batches(
        select_texts(docs),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class PackingLayout:
    """Assignment of chunks to sequences and offsets, computed only from a histogram of chunk lengths.

    Without splitting, ``plan`` needs ``plan.bins`` sequences, which is within ``plan.gap`` of the optimum. The fullest
    ``n_sequences`` of them are kept. The tokens of the rest form one overflow stream that fills the gaps in the kept
    sequences, working backwards from the last and emptiest.
    """

    def __init__(
        self,
        histogram: Mapping[int, int],
        capacity: int,
        max_padding: float = MAX_PADDING,
    ) -> None:
        self.plan = solve_cutting_stock(histogram, capacity)
        self.capacity = capacity
        self.n_tokens = sum(length * count for length, count in histogram.items())
        max_sequences = (
            int(self.n_tokens / capacity / (1 - max_padding))
            if max_padding < 1
            else self.plan.bins
        )
        self.n_sequences = min(
            self.plan.bins, max(-(-self.n_tokens // capacity), max_sequences)
        )

        # Chunks are indexed globally by length, then rank. A slot maps a range of them to the sequences of one pattern.
        self._shorter = lengths_to_offsets(
            [histogram.get(length, 0) for length in range(capacity + 1)]
        )
        patterns = [
            (sum(length * n for length, n in counts.items()), bins, counts)
            for counts, bins in self.plan.patterns
        ]
        patterns.sort(key=lambda pattern: -pattern[0])
        slots, n_assigned = [], Counter()
        for pattern_idx, (_, bins, counts) in enumerate(patterns):
            offset = 0
            for length, count in sorted(counts.items(), reverse=True):
                slots.append(
                    (
                        self._shorter[length] + n_assigned[length],
                        pattern_idx,
                        count,
                        offset,
                    )
                )
                n_assigned[length] += bins * count
                offset += length * count
        self._seats = np.array(sorted(slots), np.int64).reshape(-1, 4).T
        self._fills, bins = (
            np.array([pattern[:2] for pattern in patterns], np.int64).reshape(-1, 2).T
        )
        self._firsts = lengths_to_offsets(bins)[:-1]
        self._kept = np.clip(self.n_sequences - self._firsts, 0, bins)
        self._poured_before = lengths_to_offsets((bins - self._kept) * self._fills)

    @property
    def padding(self) -> float:
        return (
            1 - self.n_tokens / (self.n_sequences * self.capacity)
            if self.n_sequences
            else 0.0
        )

    def _poured(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place spans of the overflow stream, splitting them at gap boundaries. Returns the columns of :meth:`places`."""
        patterns = np.flatnonzero((self._kept > 0) & (self._fills < self.capacity))[
            ::-1
        ]
        gap_counts = self._kept[patterns]
        gap_sizes = self.capacity - self._fills[patterns]
        gap_offsets = lengths_to_offsets(gap_counts)
        token_offsets = lengths_to_offsets(gap_counts * gap_sizes)

        def find_gap(position: np.ndarray) -> np.ndarray:
            run = token_offsets.searchsorted(position, "right") - 1
            return gap_offsets[run] + (position - token_offsets[run]) // gap_sizes[run]

        n_parts = find_gap(ends - 1) + 1 - find_gap(starts)
        span_idx = np.repeat(np.arange(len(starts)), n_parts)
        gap_idx = run_indices(find_gap(starts), n_parts)
        run = gap_offsets.searchsorted(gap_idx, "right") - 1
        gap_start = token_offsets[run] + (gap_idx - gap_offsets[run]) * gap_sizes[run]
        part_start = np.maximum(starts[span_idx], gap_start)
        part_end = np.minimum(ends[span_idx], gap_start + gap_sizes[run])
        offset = self.capacity - gap_sizes[run] + part_start - gap_start
        return (
            span_idx,
            part_start - starts[span_idx],
            part_end - part_start,
            self.n_sequences - 1 - gap_idx,
            offset,
        )

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
        """Return the chunk index, start within the chunk, length, sequence id and offset of each part of these chunks."""
        global_idx = self._shorter[lengths] + ranks
        slot_start, pattern, per_sequence, offset = self._seats[
            :, self._seats[0].searchsorted(global_idx, "right") - 1
        ]
        bin_idx, position = np.divmod(global_idx - slot_start, per_sequence)
        sequence_id = self._firsts[pattern] + bin_idx
        offset = offset + position * lengths
        intact = np.flatnonzero(sequence_id < self.n_sequences)
        overflow = np.flatnonzero(sequence_id >= self.n_sequences)
        starts = (
            self._poured_before[pattern]
            + (bin_idx - self._kept[pattern]) * self._fills[pattern]
            + offset
        )[overflow]
        span_idx, *overflow_parts = self._poured(starts, starts + lengths[overflow])
        intact_parts = (
            intact,
            np.zeros_like(intact),
            lengths[intact],
            sequence_id[intact],
            offset[intact],
        )
        return [
            np.concatenate(columns)
            for columns in zip(intact_parts, (overflow[span_idx], *overflow_parts))
        ]


class PackingResult(NamedTuple):
    """The packed chunks (``pieces``) and their layout (``seating``), which reports the padding and optimality gap."""

    pieces: DataFrame
    seating: PackingLayout


def _build_rank_lookup(
    ranks: DataFrame, n_chunks: int, scratch: ScratchSpace
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tasks call to look up the ``rank`` of each chunk id (the ``piece`` column).

    The ranks are range-partitioned by chunk id into sorted files of bounded size. A task scans runs of consecutive
    chunks, so it needs only a few of these files, and it loads one at a time.
    """
    sorted_ranks = ranks.repartitionByRange(
        1 + n_chunks // _RANKS_PER_FILE, "piece"
    ).sortWithinPartitions("piece")
    file_index = (
        scratch.store(sorted_ranks)
        .groupBy("_metadata.file_path")
        .agg(F.min("piece").alias("first"))
    )
    paths, min_ids = file_index.toArrow().sort_by("first").to_pydict().values()

    def lookup_ranks(chunk_ids: np.ndarray) -> np.ndarray:
        result = np.empty_like(chunk_ids)
        file_indices = np.searchsorted(min_ids, chunk_ids, "right") - 1
        for file_idx in np.unique(file_indices):
            table = read_parquet_file(paths[file_idx])
            in_file = file_indices == file_idx
            result[in_file] = table["rank"].to_numpy()[
                table["piece"].to_numpy().searchsorted(chunk_ids[in_file])
            ]
        return result

    return lookup_ranks


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    scratch: ScratchSpace | None = None,
) -> PackingResult:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset``, replacing columns of those names.

    ``chunks`` must have ``doc_id``, ``start``, ``ids`` and a ``length`` from 1 to ``capacity``. Chunks are split further
    only as needed to bring the padding down to ``max_padding``, or to less than one sequence; ``max_padding=1`` disables
    splitting. The parts of a split chunk keep its other columns. Chunks of equal length are ordered by ``doc_id`` and
    ``start``, so the result does not depend on the partitioning. Empty input gives no sequences.

    The result reads a materialized copy of the chunks, which lives as long as ``scratch`` or, by default, the
    application. If Arrow cannot read that directory, the token ids are shuffled once.
    """
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    scratch = scratch or ScratchSpace(chunks.sparkSession, "pieces")
    rows = scratch.store(rows.withColumn("piece", monotonically_increasing_id()))
    chunk_lengths = rows.selectExpr(
        "piece", "row.doc_id", "row.start", "row.length", "1L AS one"
    )
    histogram = dict(chunk_lengths.groupBy("length").count().collect())
    layout = PackingLayout(histogram, capacity, max_padding)
    ranks = with_running_sum(
        chunk_lengths, ["length"], ["doc_id", "start", "piece"], "one", "rank"
    ).select("piece", "rank")
    if all(map(arrow_finds, rows.inputFiles()[:1])):
        key_col, lookup_ranks = "piece", _build_rank_lookup(
            ranks, sum(histogram.values()), scratch
        )
    else:
        rows, key_col, lookup_ranks = rows.join(ranks, "piece"), "rank", np.asarray

    def place_chunks(lengths: pa.Array, keys: pa.Array) -> pa.Array:
        chunk_idx, *columns = layout.places(
            lengths.to_numpy(), lookup_ranks(keys.to_numpy()) - 1
        )
        parts = pa.StructArray.from_arrays(
            [column.astype(np.int64) for column in columns], _PLACEMENT_COLS
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(chunk_idx)),
            parts.take(chunk_idx.argsort(kind="stable")),
        )

    distribute_package(chunks.sparkSession)
    placements = arrow_udf(
        place_chunks,
        f"array<struct<{', '.join(f'{name}: long' for name in _PLACEMENT_COLS)}>>",
    )("row.length", key_col)
    part = (
        col("row")
        .withField("start", expr("row.start + skip"))
        .withField("length", col("length"))
        .withField("ids", expr("substr(row.ids, 4 * skip + 1, 4 * length)"))
    )
    packed = rows.select("row", inline(placements)).withColumn("row", part)
    return PackingResult(packed.select("row.*", "sequence_id", "offset"), layout)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, plus the ``doc_ids`` and ``lengths`` for an attention mask.

    Other columns are ignored, and empty input gives empty output.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.length AS lengths", "ids"
    )
