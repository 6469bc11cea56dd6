"""Format conversations for fine-tuning, with a loss mask over the assistant's turns.

Formatting is vectorized to avoid per-turn string concatenation. For each batch, NumPy computes the length and offset
of every header and content segment, and scatters their bytes into one preallocated Arrow buffer that backs the result
column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from morrowcast.llm.frames import broadcast_if_small, map_arrow_partitions
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices
from morrowcast.operators.ordered import with_running_sum
from morrowcast.sources.scratch import stored

PART_BYTES = 4 << 20

_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``<turn>role<says>text</turn>`` followed by a newline.

    In roles and texts, backslashes are doubled and delimiters are escaped with a backslash, as in ``<\/turn>``. This
    prevents content from injecting a turn, and ``unescape`` restores the original exactly.
    """

    opening: str = "<turn>"
    middle: str = "<says>"
    closing: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        delimiters = self.marks
        if (
            any(len(delimiter) < 2 or "\\" in delimiter for delimiter in delimiters)
            or any(
                delimiter[0] in other[1:]
                for delimiter in delimiters
                for other in delimiters
            )
            or sum(
                other.startswith(delimiter)
                for delimiter in delimiters
                for other in delimiters
            )
            > len(delimiters)
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and must not overlap"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.opening, self.middle, self.closing

    def escape(self, strings: pa.Array) -> pa.Array:
        strings = pc.replace_substring(strings, "\\", "\\\\")
        for delimiter in self.marks:
            strings = pc.replace_substring(
                strings, delimiter, f"{delimiter[0]}\\{delimiter[1:]}"
            )
        return strings

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into its ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.opening).split(self.middle)
            for turn in formatted.split(f"{self.closing}\n")
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in list(turns)[:-1]
        ]


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    """Return the row indices at which a new conversation or conversation part starts."""
    changes = [
        pc.not_equal(turns[name][1:], turns[name][:-1])
        for name in ("conversation", "part")
    ]
    return np.flatnonzero(np.r_[True, pc.or_(*changes).to_numpy(zero_copy_only=False)])


def _format_turns(turns: pa.RecordBatch, template: ChatTemplate) -> tuple:
    """Format a batch of sorted turns. The batch must contain only complete parts."""
    roles = template.escape(turns["role"])
    texts = template.escape(turns["text"])
    segments = template.opening, roles, template.middle, texts, f"{template.closing}\n"

    def compute_offsets(length_fn) -> np.ndarray:
        lengths = [length_fn(segment) for segment in segments]
        columns = [
            np.full(len(turns), n.as_py()) if isinstance(n, pa.Scalar) else n.to_numpy()
            for n in lengths
        ]
        return lengths_to_offsets(np.column_stack(columns).ravel())

    stride = len(segments)
    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        starts = byte_offsets[index:-1:stride]
        if isinstance(segment, str):
            header = np.frombuffer(segment.encode(), np.uint8)
            target[starts[:, None] + np.arange(len(header))] = header
        else:
            content = RaggedArray.of_bytes(segment)
            target[run_indices(starts, content.lengths)] = content.values

    part_starts = _find_part_starts(turns)
    part_bounds = np.r_[part_starts, len(turns)]
    text = pa.LargeStringArray.from_buffers(
        len(part_starts), pa.py_buffer(byte_offsets[part_bounds * stride]), buffer
    )

    loss_mask = pc.is_in(
        turns["role"], pa.array(template.learned_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    base_offsets = np.repeat(char_offsets[part_starts * stride], np.diff(part_bounds))
    span_bounds = [
        (char_offsets[index::stride] - base_offsets)[loss_mask]
        for index in (stride - 2, stride - 1)
    ]
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[part_bounds],
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
    )
    return (
        turns["conv_id"].take(part_starts),
        turns["part"].take(part_starts),
        np.diff(part_bounds),
        text,
        spans,
    )


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_part_start = _find_part_starts(rows)[-1]
            if last_part_start:
                yield _format_turns(rows.slice(0, last_part_start), template)
            pending = [rows.slice(last_part_start)]
        yield from (_format_turns(rows, template) for rows in pending)

    sorted_turns = turns.repartition("conversation", "part").sortWithinPartitions(
        "conversation", "part", *_TURN_ORDER
    )
    return map_arrow_partitions(
        sorted_turns.select("conv_id", "conversation", "part", "role", "text"),
        format_partition,
        _FORMATTED_SCHEMA,
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, the formatted ``text``, ``loss_spans`` (end-exclusive code point
    offsets, one span per turn whose role is in ``learned_roles``) and ``whole``. A conversation of up to ``part_bytes``
    yields a single row with ``whole`` set to true. A longer one is split at turn boundaries into parts of about that
    size, which are formatted in parallel; concatenating them in ascending ``part`` order gives the full text.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    overhead_bytes = len("".join(template.marks).encode()) + 1
    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "coalesce(string(conv_id), '') AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumn(
        "bytes",
        octet_length("role").cast("long") + octet_length("text") + overhead_bytes,
    )
    sizes = turns.groupBy("conversation").agg(F.sum("bytes").alias("bytes"))
    oversized = broadcast_if_small(
        stored(
            sizes.filter(col("bytes") > part_bytes).select("conversation"), "long-chats"
        )
    )

    single_part_turns = turns.join(oversized, "conversation", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    formatted = _format_parts(single_part_turns, template).withColumn(
        "whole", lit(True)
    )
    if oversized.isEmpty():
        return formatted
    oversized_turns = turns.join(oversized, "conversation", "left_semi")
    oversized_turns = with_running_sum(
        oversized_turns, ["conversation"], _TURN_ORDER, "bytes", "through"
    )
    parts = _format_parts(
        oversized_turns.withColumn("part", expr(f"(through - bytes) DIV {part_bytes}")),
        template,
    )
    return formatted.union(parts.withColumn("whole", lit(False)))
