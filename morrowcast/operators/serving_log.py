"""Traffic and latency metrics for served predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, percentile_approx

from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.functions.numeric import all_finite

# Upper bounds of the latency histogram buckets, in seconds.
LATENCY_BUCKETS = (0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)

TRAFFIC_KEYS = ["model_alias", "direction", "data_source"]


def _select_latencies(log: DataFrame, key: str) -> DataFrame:
    return (
        log.filter(all_finite("latency_seconds"))
        .select("log_id", key, "latency_seconds")
        .distinct()
    )


def traffic_counts(entries: DataFrame) -> DataFrame:
    """Count predictions per alias, direction and feature source. ``entries`` must be deduplicated and may be a stream."""
    return entries.groupBy(*TRAFFIC_KEYS).agg(
        *to_aliased_columns(n_predictions="count(*)", last_served_at="max(served_at)")
    )


def compute_cumulative_histogram(
    log: DataFrame, key: str, bounds: Sequence[float] = LATENCY_BUCKETS
) -> DataFrame:
    """Count the predictions with a latency at or below each bucket bound, per ``key``."""
    buckets = ", ".join(
        f"named_struct('upper_bound', {bound}D, 'n_within', count_if(latency_seconds <= {bound}D))"
        for bound in bounds
    )
    aggregates = to_aliased_columns(
        buckets=f"array({buckets})",
        n_total="count(*)",
        total_seconds="sum(latency_seconds)",
    )
    return (
        _select_latencies(log, key)
        .groupBy(key)
        .agg(*aggregates)
        .select(key, inline("buckets"), "n_total", "total_seconds")
    )


def compute_latency_quantiles(
    log: DataFrame,
    key: str,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Approximate latency percentiles per ``key`` using mergeable sketches, with rank error at most ``1 / accuracy``."""
    sketch = percentile_approx(
        "latency_seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = (
        _select_latencies(log, key)
        .groupBy(key)
        .agg(count("*").alias("n_predictions"), sketch.alias("quantiles"))
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return summary.selectExpr(key, "n_predictions", *quantile_exprs)
