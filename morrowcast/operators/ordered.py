"""Order-dependent operations that scale to groups of any size.

A window function processes a whole group in one task. These operators split the ordered rows into segments, process
each segment separately, and carry one partial aggregate per segment forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lag,
    lead,
    percentile_approx,
    spark_partition_id,
    when,
)

from morrowcast.runtime import materialize, get_task_count
from morrowcast.sources.scratch import stored

SEGMENT = "_segment"

_SEGMENT_ROWS = 1 << 18

# Each bracket extends ten times the quantile sketch's error on either side of the target rank.
_PERCENTILE_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _PERCENTILE_ACCURACY


def assign_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into segments of roughly equal size, numbered in ``_segment``.

    The input is persisted and counted first, so more rows produce more segments rather than larger ones, and each
    segment gets its own task. Range boundaries are sampled, so materialize the result before using it twice.
    """
    df = stored(df, "unordered")
    n_segments = max(get_task_count(df.sparkSession), -(-df.count() // _SEGMENT_ROWS))
    partitioned = df.repartitionByRange(n_segments, *keys, *order_by)
    return partitioned.withColumn(SEGMENT, spark_partition_id()).repartitionById(
        n_segments, SEGMENT
    )


def join_carry_values(
    segments: DataFrame, carries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the non-null ``_carry`` values from a group's earlier segments onto each segment.

    Only the first group in a segment can have started in an earlier one, so at most one row per task is broadcast.
    """
    return segments.join(
        broadcast(carries.filter("_carry IS NOT NULL")), [*keys, SEGMENT], "left"
    )


def _compute_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    segment_window = (
        Window.partitionBy(*keys, SEGMENT)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = materialize(
        assign_segments(df, keys, order_by).withColumn(
            "_inside", agg_func(value_column).over(segment_window)
        )
    )
    totals = segments.groupBy(*keys, SEGMENT).agg(
        agg_func(value_column).alias("_total")
    )
    return join_carry_values(
        segments,
        totals.select(
            *keys, SEGMENT, agg_func("_total").over(carry_window).alias("_carry")
        ),
        keys,
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running sum of ``value_column``, including the current row. The column must not contain nulls."""
    partials = _compute_running_aggregate(df, keys, order_by, value_column, F.sum)
    return partials.selectExpr(
        *df.columns, f"_inside + coalesce(_carry, 0) AS {output_column}"
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running maximum of ``value_column``, including the current row."""
    partials = _compute_running_aggregate(df, keys, order_by, value_column, F.max)
    return partials.selectExpr(
        *df.columns, f"greatest(_inside, _carry) AS {output_column}"
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
    lead_columns: Mapping[str, str],
    segment_width: int = 65_536,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns, each given as a mapping from output name to source column.

    ``order_by[0]`` must be an integer counter. The first and last rows of each segment get their values from a second
    window that contains only these boundary rows.
    """
    segment_window = Window.partitionBy(*keys, SEGMENT).orderBy(*order_by)
    segments = df.withColumn(
        SEGMENT, expr(f"{order_by[0]} DIV {segment_width}")
    ).withColumns(
        {
            "_first": lag(SEGMENT).over(segment_window).isNull(),
            "_last": lead(SEGMENT).over(segment_window).isNull(),
            **{
                name: lag(source).over(segment_window)
                for name, source in lag_columns.items()
            },
            **{
                name: lead(source).over(segment_window)
                for name, source in lead_columns.items()
            },
        }
    )
    boundary_window = Window.partitionBy(
        *keys, expr(f"IF(_first OR _last, NULL, {SEGMENT})")
    ).orderBy(*order_by)
    cross_segment_columns = {
        name: when(
            col(boundary_flag), offset_func(source).over(boundary_window)
        ).otherwise(col(name))
        for boundary_flag, offset_func, columns in (
            ("_first", lag, lag_columns),
            ("_last", lead, lead_columns),
        )
        for name, source in columns.items()
    }
    return segments.withColumns(cross_segment_columns).drop(SEGMENT, "_first", "_last")


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Compute exact, linearly interpolated ``percentiles`` of ``value`` for a small, fixed number of very large groups.

    Spark's built-in ``percentile`` collects a group's values in one task. Here a quantile sketch first brackets each
    target rank. Values outside the brackets are clamped to a bracket edge, which preserves the target order statistics
    and lets nearly all rows be aggregated before the shuffle. ``fractions`` must be in ascending order.
    """
    df = df.select(*keys, "value")
    edges = [
        min(max(fraction + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for fraction in fractions
        for sign in (-1, 1)
    ]
    brackets = df.groupBy(*keys).agg(
        count("*").alias("n"),
        percentile_approx("value", edges, _PERCENTILE_ACCURACY).alias("edge"),
    )
    clamp_exprs = ", ".join(
        f"IF(value >= edge[{i}], least(value, edge[{i + 1}]), NULL)"
        for i in range(0, len(edges), 2)
    )
    clamped = expr(
        f"IF(n < {_PERCENTILE_ACCURACY}, value, greatest(edge[0], {clamp_exprs})) AS value"
    )
    counts = (
        df.join(broadcast(brackets), list(keys))
        .groupBy(*keys, "n", clamped)
        .agg(count("*").alias("ties"))
    )
    ranked = with_running_sum(counts, keys, ["value"], "ties", "through")

    def interpolate(fraction: float) -> str:
        position = f"{fraction}D * (n - 1)"
        low, high = (
            f"min(IF(through > {round_func}({position}), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({position} - floor({position}))"

    percentiles = expr(
        f"array({', '.join(map(interpolate, fractions))}) AS percentiles"
    )
    return ranked.groupBy(*keys, "n").agg(percentiles)
