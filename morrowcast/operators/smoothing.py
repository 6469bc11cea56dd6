"""Exponential moving averages (EMAs) computed with native window functions, without Python UDFs.

With ``decay = 1 - alpha``, the recurrence ``e = decay * e + alpha * x``, seeded with the first value, expands to

    e[t] = alpha * sum(x[i] * decay ** (t - i)) + x[first] * decay ** (number of values so far).

The sum is a running sum of ``x[i] / decay ** i``, rescaled by ``decay ** t``. That would overflow on a long
sequence, so the sum restarts in each block and carries over the final value of the previous block. Blocks are long
enough that any older contribution has decayed far below double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.operators.ordered import SEGMENT, assign_segments, join_carry_values
from morrowcast.runtime import materialize

_DECAY_PER_BLOCK = 1e-200
_NEGLIGIBLE_WEIGHT = 1e-20


@dataclass(frozen=True)
class EmaSpec:
    """Defines an EMA of the SQL expression ``source``, which may contain only leading nulls."""

    name: str
    source: str
    alpha: float

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError("alpha must lie strictly between 0 and 1")

    def decay(self, n_rows: str) -> str:
        return f"pow({1 - self.alpha!r}D, {n_rows})"

    def rows_until(self, weight: float) -> int:
        """Return the number of rows it takes for the decay factor to fall to ``weight``."""
        return math.ceil(math.log(weight) / math.log1p(-self.alpha))


def span_to_alpha(span: int) -> float:
    """Return the smoothing factor of an EMA with the given span."""
    return 2 / (span + 1)


def with_emas(
    df: DataFrame, emas: Sequence[EmaSpec], keys: Sequence[str], row_no_col: str
) -> DataFrame:
    """Add EMA columns over groups of bounded size. ``row_no_col`` must number each group's rows consecutively."""
    block_size = min(ema.rows_until(_DECAY_PER_BLOCK) for ema in emas)
    slow_emas = [ema for ema in emas if ema.rows_until(_NEGLIGIBLE_WEIGHT) > block_size]
    if slow_emas:
        df = with_emas(df, slow_emas, keys, row_no_col)
        emas = [ema for ema in emas if ema not in slow_emas]

    partition_cols = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {partition_cols}, _block ORDER BY {row_no_col} ROWS UNBOUNDED PRECEDING)"
    running_window = f"OVER (PARTITION BY {partition_cols} ORDER BY _block, {row_no_col} ROWS UNBOUNDED PRECEDING)"
    block_exprs, ema_exprs = {}, {}
    for ema in emas:
        name = ema.name
        source = f"({ema.source})"
        scale = ema.decay("_step")
        block_exprs[name] = (
            f"{ema.alpha!r}D * {scale} * sum({source} / {scale}) {block_window}"
        )
        block_end = (
            f"last(IF(_step = {block_size - 1}, {name}, NULL), true) {running_window}"
        )
        carry = f"IF(_step = {block_size - 1}, 0, coalesce({block_end}, 0))"
        seed_term = f"first({source}, true) {running_window} * {ema.decay(f'count({source}) {running_window}')}"
        ema_exprs[name] = f"{name} + {carry} * {ema.decay('_step + 1')} + {seed_term}"
    blocks = df.withColumns(
        to_column_map(
            _block=f"{row_no_col} DIV {block_size}",
            _step=f"{row_no_col} % {block_size}",
        )
    )
    return (
        blocks.withColumns(to_column_map(**block_exprs))
        .withColumns(to_column_map(**ema_exprs))
        .drop("_block", "_step")
    )


def with_distributed_ema(
    df: DataFrame, ema: EmaSpec, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add an EMA of a non-null value, and a 1-based ``seq_no``, over groups of any size.

    Each segment's EMA is first computed independently. It is then corrected by the difference between the value
    carried over from earlier segments and the segment's own seed, decayed along the segment.
    """
    name, segment_keys = ema.name, [*keys, SEGMENT]
    numbered = assign_segments(df, keys, order_by)
    numbered = numbered.withColumn(
        "_row", row_number().over(Window.partitionBy(*segment_keys).orderBy(*order_by))
    )
    segments = materialize(with_emas(numbered, [ema], segment_keys, "_row"))

    # `own` is a segment's contribution to the EMA at its last row; the true EMA there is the decayed sum of these so far.
    partition_cols = ", ".join(keys)
    lookback = ema.rows_until(_DECAY_PER_BLOCK)
    segment_window = f"OVER (PARTITION BY {partition_cols} ORDER BY {SEGMENT})"
    lookback_window = f"OVER (PARTITION BY {partition_cols} ORDER BY through RANGE {lookback} PRECEDING)"
    end_ema = f"aggregate(parts, 0D, (total, part) -> total + part.own * {ema.decay('through - part.through')})"
    carries = (
        segments.groupBy(*segment_keys)
        .agg(
            *to_aliased_columns(
                n="count(*)",
                opening=f"min_by({name}, _row)",
                closing=f"max_by({name}, _row)",
            )
        )
        .withColumns(to_column_map(through=f"sum(n) {segment_window}"))
        .withColumns(
            to_column_map(
                own=f"closing - IF(through = n, 0, opening * {ema.decay('n')})"
            )
        )
        .withColumns(
            to_column_map(parts=f"collect_list(struct(through, own)) {lookback_window}")
        )
        .select(
            *segment_keys,
            *to_aliased_columns(
                _before="through - n",
                _carry=f"lag({end_ema}) {segment_window}",
                _opening="opening",
            ),
        )
    )
    return join_carry_values(segments, carries, keys).selectExpr(
        *df.columns,
        "_row + coalesce(_before, 0) AS seq_no",
        f"{name} + coalesce((_carry - _opening) * {ema.decay('_row')}, 0) AS {name}",
    )
