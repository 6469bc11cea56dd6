"""Queries for walk-forward validation splits and the naive baselines evaluated on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from morrowcast.columns import (
    DATE_COL,
    DETERMINISTIC_BASELINES,
    LAST_RETURN_COL,
    SERIES_COL,
    SERIES_DATE_KEY,
)
from morrowcast.functions.rolling import log_return, percent_return
from morrowcast.operators import splits
from morrowcast.operators.baselines import baseline_forecasts
from morrowcast.operators.features import get_training_rows, with_outcomes
from morrowcast.operators.forecasts import SERIES_CANDIDATE
from morrowcast.operators.market import build_own_price_history
from morrowcast.operators.metrics import summarize_folds
from morrowcast.operators.report import scorecard
from morrowcast.runtime import repartition_for_compute
from morrowcast.settings import ValidationConfig
from morrowcast.sources.tables import read_table


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the stored feature table that are usable for training."""
    return get_training_rows(read_table(spark, data_dir, "feature_rows"))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and class balance of each series' development and out-of-sample periods."""
    return splits.profile_periods(read_labelled_rows(spark, data_dir))


def tuning_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five purged walk-forward folds of each series' development period."""
    timelines_df = splits.build_timelines(read_labelled_rows(spark, data_dir))
    return timelines_df.select(SERIES_COL, inline(splits.tuning_folds().describe()))


def walk_forward_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' out-of-sample refit windows for both expanding and rolling training modes."""
    mode_structs = [
        struct(
            lit(mode).alias("train_mode"),
            splits.refit_windows(ValidationConfig(train_mode=mode))
            .describe()
            .alias("blocks"),
        )
        for mode in ("expanding", "rolling")
    ]
    timelines_df = splits.build_timelines(read_labelled_rows(spark, data_dir))
    return timelines_df.select(SERIES_COL, inline(array(*mode_structs))).select(
        SERIES_COL, "train_mode", inline("blocks")
    )


def baseline_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate out-of-sample forecasts for the three deterministic baselines."""
    forecasts_df = baseline_forecasts(
        read_labelled_rows(spark, data_dir),
        splits.refit_windows(),
        DETERMINISTIC_BASELINES,
    )
    return forecasts_df.select(
        *SERIES_CANDIDATE, DATE_COL, "window_no", "label", "proba"
    )


def stratified_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible random forecasts, sampled at the positive-class rate of each window's training data."""
    forecasts_df = baseline_forecasts(
        read_labelled_rows(spark, data_dir), splits.refit_windows(), ["stratified"]
    )
    return forecasts_df.select(*SERIES_DATE_KEY, "window_no", "train_share", "proba")


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deterministic baselines' AUC on the tuning folds, as a benchmark for tuned models."""
    forecasts_df = baseline_forecasts(
        read_labelled_rows(spark, data_dir),
        splits.tuning_folds(),
        DETERMINISTIC_BASELINES,
    )
    return summarize_folds(forecasts_df).withColumnsRenamed(
        {"score_mean": "auc_mean", "score_std": "auc_std"}
    )


def baseline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare persistence with the other deterministic baselines on classification and backtest metrics from raw prices."""
    history_df = repartition_for_compute(
        build_own_price_history(read_table(spark, data_dir, "price_days")), SERIES_COL
    )
    returns_df = history_df.withColumns(
        {
            "price_return": percent_return("price"),
            LAST_RETURN_COL: log_return("price", 1),
        }
    )
    labelled_df = with_outcomes(returns_df).dropna(subset=LAST_RETURN_COL)
    scorecard_df = scorecard(
        baseline_forecasts(labelled_df, splits.refit_windows(), DETERMINISTIC_BASELINES)
    )
    return scorecard_df.select(
        *SERIES_CANDIDATE, "n_days", "auc", "accuracy", "sharpe", "max_drawdown"
    )
