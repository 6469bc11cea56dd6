"""Per-series drift detection between a current window and the preceding reference window."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nth_value, size, when

from morrowcast.columns import DATE_COL, FEATURES, SERIES_COL
from morrowcast.functions.expressions import (
    to_column_map,
    to_aliased_columns,
    string_array_literal,
)
from morrowcast.functions.rolling import reverse_row_number
from morrowcast.functions.tails import chi_squared_tail, kolmogorov_smirnov_tail
from morrowcast.operators.dedupe import keep_latest
from morrowcast.operators.groups import Chunk, pack_features, apply_per_group
from morrowcast.runtime import distribute_package, repartition_for_compute
from morrowcast.settings import MonitoringConfig

# Feature name used to monitor the served model's predicted probability alongside the input features.
PREDICTION = "prediction"

# With method 'auto', larger reference windows use distance metrics, since tests flag negligible shifts in large samples.
_MAX_ROWS_FOR_TEST = 1000
_MIN_SCALE = 0.001

WINDOW_COLUMNS = ["current_start", "current_end", "reference_rows"]

_TEST_STATISTICS_SCHEMA = (
    "feature_no int, n_values int, n_unseen bigint, reference_mean double, current_mean double, largest_gap bigint, "
    "statistic double, z_squared double, chi_squared double"
)


def build_drift_windows(
    df: DataFrame,
    config: MonitoringConfig = MonitoringConfig(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the current (``is_current``) and reference rows of each series with enough history, with features in ``x``."""
    full_window = Window.partitionBy(SERIES_COL).orderBy(desc(DATE_COL))
    full_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = repartition_for_compute(
        pack_features(df, features), SERIES_COL
    ).withColumns(
        {
            "age": reverse_row_number(),
            "n_rows": count("*").over(full_window),
            "current_start": nth_value(DATE_COL, config.current_rows).over(full_window),
            "current_end": F.max(DATE_COL).over(full_window),
        }
    )
    prior_rows_expr = f"n_rows - {config.current_rows}"
    flagged_df = ranked_df.withColumns(
        to_column_map(
            is_current=f"age <= {config.current_rows}",
            reference_rows=(
                f"least({prior_rows_expr}, {config.reference_rows})"
                if config.reference_rows
                else prior_rows_expr
            ),
        )
    )
    filtered_df = flagged_df.filter(
        f"n_rows >= {config.min_rows} AND age <= {config.current_rows} + reference_rows"
    )
    return filtered_df.drop("age", "n_rows")


def get_monitored_features(
    config: MonitoringConfig = MonitoringConfig(), features: Sequence[str] = FEATURES
) -> dict[str, str]:
    """Map each monitored feature to the SQL expression that reads it from the ``x`` array."""
    return {
        name: f"x[{index}]"
        for index, name in enumerate(features)
        if name not in config.exclude
    }


def round_columns(columns: Mapping[str, str], decimals: int = 9) -> dict[str, str]:
    """Round the column expressions so that floating-point error does not make equal values distinct."""
    return {
        name: f"rint(({expr}) * 1e{decimals}) / 1e{decimals}"
        for name, expr in columns.items()
    }


def _compute_distribution_statistics(
    windows: DataFrame, columns: Mapping[str, str], current_rows: int
) -> DataFrame:
    """Compute all test statistics and distances for each column in one pass over its distinct values."""
    group_keys = [SERIES_COL, "feature_no", *WINDOW_COLUMNS]
    values_df = repartition_for_compute(windows, SERIES_COL).selectExpr(
        SERIES_COL,
        *WINDOW_COLUMNS,
        "is_current",
        f"posexplode(array({', '.join(columns.values())})) AS (feature_no, value)",
    )
    counts_df = values_df.groupBy(*group_keys, "value").agg(
        *to_aliased_columns(new="count_if(is_current)", old="count_if(NOT is_current)")
    )
    value_window = f"PARTITION BY {SERIES_COL}, feature_no ORDER BY value"
    over_cumulative = f"OVER ({value_window} ROWS UNBOUNDED PRECEDING)"
    distribution_df = counts_df.withColumns(
        to_column_map(
            gap=f"abs(sum(old * {current_rows} - new * reference_rows) {over_cumulative})",
            width=f"lead(value) OVER ({value_window}) - value",
            offset=f"value - first(value) {over_cumulative}",
            p="old / reference_rows",
            q=f"new / {current_rows}",
        )
    )
    n_pairs_expr = f"(reference_rows * {current_rows})"
    stddev_expr = (
        "sqrt(greatest(sum(p * offset * offset) - pow(sum(p * offset), 2), 0))"
    )
    divergence_expr = " + ".join(
        f"IF({prob_col} > 0, {prob_col} * ln(2 * {prob_col} / (p + q)), 0)"
        for prob_col in "pq"
    )
    return distribution_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            n_values="int(count(value))",
            n_unseen="count_if(old = 0)",
            reference_mean="sum(p * value)",
            current_mean="sum(q * value)",
            largest_gap="max(gap)",
            statistic=f"max(gap) / {n_pairs_expr}",
            z_squared=f"sum((p - q) * (p - q) / (old + new)) * {n_pairs_expr}",
            chi_squared=f"sum(try_divide((p - q) * (p - q), p)) * {current_rows}",
            wasserstein=f"sum(gap * width) / {n_pairs_expr} / greatest({stddev_expr}, {_MIN_SCALE}D)",
            jensen_shannon=f"sqrt(greatest(sum({divergence_expr}) / 2, 0))",
        )
    )


def _compute_series_statistics(current_rows: int, days: pa.Table) -> Iterator[Chunk]:
    """Compute the test statistics for each column of one series. Nulls sort first."""
    window_info = days.select(WINDOW_COLUMNS).slice(0, 1).to_pylist()[0]
    flat_values = days["values"].combine_chunks().flatten()
    reference_rows = window_info["reference_rows"]
    n_pairs = window_info["reference_rows"] * current_rows
    values, is_valid = (
        arr.to_numpy(zero_copy_only=False).reshape(len(days), -1).T
        for arr in (flat_values, flat_values.is_valid())
    )
    sort_order = (
        np.lexsort((values, is_valid)) if flat_values.null_count else values.argsort()
    )
    values, is_valid = (
        np.take_along_axis(arr, sort_order, axis=1) for arr in (values, is_valid)
    )

    # From here on, the distinct values of all columns are concatenated into one flat array.
    is_duplicate = (values[:, 1:] == values[:, :-1]) | np.isnan(
        values[:, 1:]
    ) & np.isnan(values[:, :-1])
    run_starts = np.flatnonzero(
        np.insert(
            ~is_duplicate | (is_valid[:, 1:] != is_valid[:, :-1]), 0, True, axis=1
        )
    )
    cur_counts = np.add.reduceat(
        days["is_current"].to_numpy().take(sort_order).ravel(), run_starts, dtype=int
    )
    ref_counts = np.diff(run_starts, append=values.size) - cur_counts
    col_index = run_starts // len(days)
    col_starts = col_index.searchsorted(np.arange(len(values)))
    cdf_diff = (ref_counts * current_rows - cur_counts * reference_rows).cumsum()
    largest_gap = np.maximum.reduceat(
        np.abs(cdf_diff - np.append(0, cdf_diff)[col_starts][col_index]), col_starts
    )
    p = ref_counts / reference_rows
    q = cur_counts / current_rows
    sum_by_column = partial(np.add.reduceat, indices=col_starts)
    values, all_null = np.where(is_valid, values, 0).take(run_starts), ~is_valid.any(
        axis=1
    )
    yield window_info | {
        "feature_no": np.arange(len(col_starts)),
        "n_values": sum_by_column(is_valid.take(run_starts), dtype=int),
        "n_unseen": sum_by_column(ref_counts == 0, dtype=int),
        "reference_mean": pa.array(sum_by_column(p * values), mask=all_null),
        "current_mean": pa.array(sum_by_column(q * values), mask=all_null),
        "largest_gap": largest_gap,
        "statistic": largest_gap / n_pairs,
        "z_squared": sum_by_column((p - q) * (p - q) / (ref_counts + cur_counts))
        * n_pairs,
        "chi_squared": sum_by_column(
            (p - q) * (p - q) / np.where(ref_counts > 0, p, np.inf)
        )
        * current_rows,
    }


def _compute_test_statistics(
    windows: DataFrame, columns: Mapping[str, str], current_rows: int
) -> DataFrame:
    """Like :func:`_compute_distribution_statistics`, but skip the distances and avoid exploding by day and column.

    The p-values are computed outside the JVM anyway, so each series is sorted as a single NumPy matrix.
    """
    values_expr = (
        f"CAST(array({', '.join(columns.values())}) AS array<double>) AS values"
    )
    values_df = windows.selectExpr(
        SERIES_COL, *WINDOW_COLUMNS, "is_current", values_expr
    )
    stats_df = apply_per_group(
        values_df,
        [SERIES_COL],
        partial(_compute_series_statistics, current_rows),
        _TEST_STATISTICS_SCHEMA,
        WINDOW_COLUMNS,
    )
    return stats_df.withColumns(
        to_column_map(wasserstein="double(NULL)", jensen_shannon="double(NULL)")
    )


def compare_windows(
    windows: DataFrame,
    columns: Mapping[str, str],
    config: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Return one row per series and column with its ``method`` and ``drifted`` flag; both are null for all-null columns.

    Tests produce a ``p_value``: Kolmogorov-Smirnov for high-cardinality columns, otherwise a two-proportion z-test
    or a chi-squared test. Distance metrics produce a ``distance``: normalized Wasserstein for high-cardinality
    columns, otherwise Jensen-Shannon.
    """
    distribute_package(windows.sparkSession)
    use_test_expr = {
        "test": "true",
        "distance": "false",
        "auto": f"reference_rows <= {_MAX_ROWS_FOR_TEST}",
    }[config.method]
    method_expr = f"""CASE
        WHEN n_values = 0 THEN NULL
        WHEN n_values > {config.few_values} THEN IF({use_test_expr}, 'kolmogorov_smirnov', 'wasserstein')
        WHEN NOT {use_test_expr} THEN 'jensen_shannon'
        WHEN n_values = 1 THEN 'constant' WHEN n_values = 2 THEN 'z_test' ELSE 'chi_squared' END"""
    compute_statistics = (
        _compute_test_statistics
        if config.method == "test"
        else _compute_distribution_statistics
    )
    stats_df = compute_statistics(windows, columns, config.current_rows).withColumn(
        "method", F.expr(method_expr)
    )
    ks_gap = F.expr("IF(method = 'kolmogorov_smirnov', largest_gap, NULL)")
    p_value = (
        when(F.expr("method = 'constant'"), 1.0)
        .when(F.expr("method = 'z_test'"), chi_squared_tail(col("z_squared"), lit(1)))
        .when(F.expr("method = 'chi_squared' AND n_unseen > 0"), 0.0)
        .when(
            F.expr("method = 'chi_squared'"),
            chi_squared_tail(col("chi_squared"), col("n_values") - 1),
        )
    )
    if config.method != "distance":
        p_value = p_value.otherwise(
            kolmogorov_smirnov_tail(
                ks_gap, lit(config.current_rows), col("reference_rows")
            )
        )
    results_df = stats_df.withColumns(
        {
            "feature": string_array_literal(list(columns))[col("feature_no")],
            "p_value": p_value,
            "distance": F.expr(
                "CASE method WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon END"
            ),
        }
    )
    return results_df.selectExpr(
        SERIES_COL,
        "feature",
        "feature_no",
        *WINDOW_COLUMNS,
        "reference_mean",
        "current_mean",
        "n_values",
        "method",
        "statistic",
        "p_value",
        "distance",
        f"coalesce(p_value < {config.p_threshold}, distance >= {config.distance_threshold}) AS drifted",
    )


def summarize_drift(
    results_df: DataFrame, config: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Return one row per series with an ``alert`` flag and its ``reasons``. ``prediction_drift`` is null without a model."""
    is_feature_expr = f"feature != '{PREDICTION}'"
    drifted_names_expr = f"sort_array(collect_list(IF(drifted AND {is_feature_expr}, struct(feature_no, feature), NULL))).feature"
    summary_df = results_df.groupBy(SERIES_COL, *WINDOW_COLUMNS).agg(
        *to_aliased_columns(
            drifted_features=f"array_join({drifted_names_expr}, ',')",
            n_drifted=f"count_if(drifted AND {is_feature_expr})",
            drifted_share=f"try_divide(count_if(drifted AND {is_feature_expr}), count_if({is_feature_expr}))",
            prediction_drift=f"max(IF({is_feature_expr}, NULL, drifted))",
        )
    )
    reasons_expr = f"""array_compact(array(
        IF(drifted_share >= {config.alert_share}, concat(n_drifted, ' features drifted: ', drifted_features), NULL),
        IF({config.alert_on_prediction} AND prediction_drift, 'the predictions drifted', NULL)))"""
    return summary_df.withColumn("reasons", F.expr(reasons_expr)).withColumn(
        "alert", size("reasons") > 0
    )


def get_latest_checks(drift_log_df: DataFrame) -> DataFrame:
    """Return the latest run in the drift log for each series and window end date."""
    return keep_latest(
        drift_log_df.dropna(subset="current_end"),
        [SERIES_COL, "current_end"],
        "checked_at",
        "run_id",
    )
