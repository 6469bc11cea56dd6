"""Per-series data quality checks and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, row_number

from morrowcast.columns import DATE_COL, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.functions.rolling import series_window, reverse_row_number
from morrowcast.operators.contracts import EVENT_CHECKS, PRICE_CHECKS, passes_checks
from morrowcast.operators.dedupe import top_n_per_key
from morrowcast.operators.market import (
    LOOKBACK_ROWS,
    get_event_keys,
    with_market_columns,
)
from morrowcast.operators.ordered import with_lag_and_lead
from morrowcast.settings import CoverageConfig

_RECOMPUTED_COLUMNS = ("price_return", "price_lag_1", "price_volatility_7d", "spread")
_ROUNDING_TOLERANCE = 1e-9
_WARNING_THRESHOLD = 1e-6


def summarize_validation(
    prices: DataFrame, events: DataFrame, coverage: CoverageConfig = CoverageConfig()
) -> DataFrame:
    """Validate each series' raw prices, the events on its dates and their join, in a single summary.

    Both sides are aggregated by date first, so the join's row count is known without producing its rows.
    """
    price_counts = prices.groupBy(*SERIES_DATE_KEY).agg(
        count("*").alias("n"), count_if(~passes_checks(PRICE_CHECKS)).alias("bad")
    )
    keys = get_event_keys(events)
    event_counts = (
        events.withColumnRenamed("event_date", DATE_COL)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_events"),
            count_if(~passes_checks(EVENT_CHECKS)).alias("bad_events"),
        )
    )

    def sum_dated_rows(expr: str) -> str:
        return f"sum(IF({DATE_COL} IS NULL, 0, {expr}))"

    aggregates = to_aliased_columns(
        undated_rows=f"sum(IF({DATE_COL} IS NULL, n, 0))",
        n_rows=sum_dated_rows("n"),
        first_date=f"min({DATE_COL})",
        last_date=f"max({DATE_COL})",
        invalid_rows=sum_dated_rows("bad"),
        repeated_dates=sum_dated_rows("int(n > 1)"),
        merged_rows=sum_dated_rows("n * coalesce(n_events, 1)"),
        invalid_events=sum_dated_rows("n * coalesce(bad_events, 0)"),
    )
    start_in_range = col("first_date").between(
        coverage.earliest_start, coverage.latest_start
    )
    coverage_ok = coalesce(
        start_in_range & (col("last_date") >= coverage.earliest_end), lit(False)
    )
    passed = F.expr(
        "coverage_ok AND merged_rows = n_rows AND invalid_rows + repeated_dates + invalid_events = 0"
    )
    summary = (
        price_counts.join(event_counts, keys, "left")
        .groupBy(SERIES_COL)
        .agg(*aggregates)
    )
    return summary.withColumn("coverage_ok", coverage_ok).withColumn("passed", passed)


def find_out_of_order_rows(prices: DataFrame) -> DataFrame:
    """Return rows whose date is not after that of the series' previous row by ``row_id``, ignoring null dates."""
    dated = prices.select(SERIES_COL, "row_id", DATE_COL).dropna(subset=DATE_COL)
    return with_lag_and_lead(
        dated, [SERIES_COL], ["row_id"], {"previous_date": DATE_COL}, {}
    ).filter(f"{DATE_COL} <= previous_date")


def profile_series(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each series' row count, date range, flagged row count and top event types as ``type=count|...``."""
    dated = prices.filter(f"{DATE_COL} IS NOT NULL")
    stats = dated.groupBy(SERIES_COL).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            first_date=f"min({DATE_COL})",
            last_date=f"max({DATE_COL})",
            flagged_rows="count_if(event_flag != 0)",
        )
    )
    type_counts = (
        dated.filter("event_type IS NOT NULL").groupBy(SERIES_COL, "event_type").count()
    )
    top_types_expr = "array_join(sort_array(collect_list(struct(rank_no, concat(event_type, '=', count) AS text))).text, '|')"
    top_types = top_n_per_key(
        type_counts, [SERIES_COL], [desc("count"), "event_type"], top_n
    )
    top_types = top_types.groupBy(SERIES_COL).agg(
        *to_aliased_columns(top_event_types=top_types_expr)
    )
    return stats.join(top_types, SERIES_COL, "left").fillna({"top_event_types": ""})


def compare_derived_columns(history: DataFrame, tail_rows: int = 250) -> DataFrame:
    """Recompute derived columns for each series' latest rows and report the largest difference from supplied values."""
    tail = history.withColumn("age", reverse_row_number()).filter(f"age <= {tail_rows}")
    recomputed = with_market_columns(
        tail.withColumnsRenamed(
            {name: f"supplied_{name}" for name in _RECOMPUTED_COLUMNS}
        )
    )
    abs_diff = f"greatest({', '.join(f'nanvl(abs({name} - supplied_{name}), NULL)' for name in _RECOMPUTED_COLUMNS)})"
    return (
        recomputed.withColumn(
            "checked", row_number().over(series_window()) > LOOKBACK_ROWS
        )
        .groupBy(SERIES_COL)
        .agg(
            *to_aliased_columns(
                n_checked="count_if(checked)",
                max_gap=f"max(IF(checked AND {abs_diff} >= {_ROUNDING_TOLERANCE}, {abs_diff}, 0))",
            )
        )
        .withColumn("warn", col("max_gap") > _WARNING_THRESHOLD)
    )


def find_misaligned_labels(df: DataFrame) -> DataFrame:
    """Return rows whose stored label disagrees with the sign of the next return, or is set without a next return."""
    outcomes = df.select(
        *SERIES_DATE_KEY,
        *to_aliased_columns(
            label="nanvl(label, NULL)", next_return="nanvl(next_return, NULL)"
        ),
    )
    checked = outcomes.withColumns(
        to_column_map(
            expected_label="double(next_return > 0)",
            problem="IF(next_return IS NULL, 'no_next_return', 'mismatch')",
        )
    )
    return checked.filter("NOT label <=> expected_label").distinct()
