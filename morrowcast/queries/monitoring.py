"""Monitoring queries for feature drift, prediction drift and serving latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import SERIES_COL
from morrowcast.operators import drift, serving_log
from morrowcast.operators.features import get_complete_rows
from morrowcast.operators.registry import get_current_models
from morrowcast.operators.scoring import score
from morrowcast.plans import monitoring
from morrowcast.settings import MonitoringConfig
from morrowcast.sources.tables import read_table
from morrowcast.sources.workspace import Workspace


def _read_drift_windows(
    spark: SparkSession, data_dir: str, config: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    return drift.build_drift_windows(
        get_complete_rows(read_table(spark, data_dir, "feature_rows")), config
    )


def _compute_feature_drift(
    spark: SparkSession, data_dir: str, config: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    return drift.compare_windows(
        _read_drift_windows(spark, data_dir, config),
        drift.get_monitored_features(config),
        config,
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on each high-cardinality feature."""
    drift_df = _compute_feature_drift(spark, data_dir).filter(
        "method = 'kolmogorov_smirnov'"
    )
    return drift_df.select(
        SERIES_COL, "feature", "reference_rows", "statistic", "p_value", "drifted"
    )


def drift_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test binary and other low-cardinality features for drift using their value counts."""
    drift_df = _compute_feature_drift(spark, data_dir).filter(
        "method != 'kolmogorov_smirnov'"
    )
    return drift_df.select(
        SERIES_COL, "feature", "n_values", "method", "p_value", "drifted"
    )


def drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each feature's current distribution and its full history in the series."""
    drift_df = _compute_feature_drift(
        spark, data_dir, MonitoringConfig(reference_rows=None, method="distance")
    )
    return drift_df.select(SERIES_COL, "feature", "method", "distance", "drifted")


def drift_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature with its full history in the series.

    Uses a statistical test for short histories and a distance metric for long ones.
    """
    drift_df = _compute_feature_drift(
        spark, data_dir, MonitoringConfig(reference_rows=None, method="auto")
    )
    return drift_df.select(
        SERIES_COL,
        "feature",
        "reference_rows",
        "method",
        "p_value",
        "distance",
        "drifted",
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each champion model's predicted probabilities for drift. Results are null for series without a champion."""
    windows_df = _read_drift_windows(spark, data_dir)
    champions_df = get_current_models(read_table(spark, data_dir, "model_versions"))
    drift_df = drift.compare_windows(
        score(windows_df, champions_df),
        drift.round_columns({drift.PREDICTION: "proba_up"}),
    )
    return drift_df.join(
        champions_df.select(SERIES_COL, "version_no"), SERIES_COL, "left"
    ).select(
        SERIES_COL, "version_no", "reference_mean", "current_mean", "p_value", "drifted"
    )


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the drift status of each series, computed from its raw prices and champion model."""
    return monitoring.monitor(Workspace.scratch(spark, data_dir)).select(
        SERIES_COL,
        "current_end",
        "reference_rows",
        "drifted_features",
        "drifted_share",
        "prediction_drift",
        "alert",
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived drift checks to the JSON Lines log and return the latest check per series and day."""
    workspace = Workspace.scratch(spark, data_dir)
    monitoring.get_drift_log(workspace).append(workspace.source("drift_runs"))
    return monitoring.read_drift_history(workspace).select(
        SERIES_COL,
        "current_end",
        "run_id",
        "checked_at",
        "drifted_share",
        "prediction_drift",
        "alert",
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of prediction latency per model alias."""
    return serving_log.compute_cumulative_histogram(
        read_table(spark, data_dir, "serving_log"), "model_alias"
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per series."""
    return serving_log.compute_latency_quantiles(
        read_table(spark, data_dir, "serving_log"), SERIES_COL
    )
