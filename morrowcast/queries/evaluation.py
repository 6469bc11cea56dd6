"""Queries that evaluate the stored out-of-sample predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, when

from morrowcast.columns import DATE_COL
from morrowcast.operators import backtest, bootstrap, metrics, report, significance
from morrowcast.operators.forecasts import (
    SERIES_CANDIDATE,
    is_baseline,
    get_scored_days,
)
from morrowcast.operators.preprocessing import fit_platt_scaling
from morrowcast.plans import reporting
from morrowcast.sources.tables import read_table
from morrowcast.sources.workspace import Workspace


def _read_scored_days(
    spark: SparkSession, data_dir: str, min_per_label: int = 0
) -> DataFrame:
    return get_scored_days(read_table(spark, data_dir, "forecasts"), min_per_label)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, macro-averaged metrics and AUC per series and candidate."""
    return metrics.compute_metrics(_read_scored_days(spark, data_dir)).select(
        *SERIES_CANDIDATE,
        "tp",
        "fp",
        "tn",
        "fn",
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
        "auc",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC curve for every series that contains both classes."""
    return metrics.compute_roc_points(_read_scored_days(spark, data_dir, 1))


def pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact AUC pooled across all series, along with its mean per-series AUC."""
    scored_df = _read_scored_days(spark, data_dir)
    mean_auc_df = (
        metrics.compute_metrics(scored_df)
        .groupBy("candidate")
        .agg(avg("auc").alias("mean_series_auc"))
    )
    return metrics.compute_distributed_auc(scored_df, ["candidate"]).join(
        mean_auc_df, "candidate"
    )


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each candidate's performance across refit windows."""
    return metrics.compute_window_stability(_read_scored_days(spark, data_dir))


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score, Brier skill score against the majority baseline, and log loss."""
    metrics_df = metrics.with_brier_skill(
        metrics.compute_metrics(_read_scored_days(spark, data_dir))
    )
    return metrics_df.select(
        *SERIES_CANDIDATE, "n_days", "brier", "brier_skill", "log_loss"
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probability with the observed frequency in ten quantile bins."""
    return metrics.compute_reliability_curve(
        _read_scored_days(spark, data_dir).filter(~is_baseline())
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling parameters to each model's held-out probabilities."""
    return fit_platt_scaling(_read_scored_days(spark, data_dir).filter(~is_baseline()))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates in each series by AUC and by Sharpe ratio, and flag the best model and best baseline."""
    ranked_df = report.with_standings(
        report.scorecard(_read_scored_days(spark, data_dir, 1))
    )
    return ranked_df.select(
        *SERIES_CANDIDATE,
        "kind",
        "auc",
        "sharpe",
        "auc_rank",
        "sharpe_rank",
        "best_of_kind",
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% block-bootstrap confidence intervals for each candidate's AUC and accuracy."""
    statistics = [bootstrap.AUC, bootstrap.ACCURACY]
    metrics_df = metrics.compute_metrics(
        _read_scored_days(spark, data_dir, 1),
        SERIES_CANDIDATE,
        bootstrap.days_for(*statistics),
    )
    return bootstrap.with_intervals(
        metrics_df.select(*SERIES_CANDIDATE, "auc", "accuracy", "days"), statistics
    )


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC gain over the best baseline in its series, with a paired block-bootstrap interval."""
    comparison_df = report.contest(_read_scored_days(spark, data_dir, 1)).filter(
        ~is_baseline()
    )
    return comparison_df.select(
        *SERIES_CANDIDATE, "best_baseline", "delta_auc", "delta_low", "delta_high"
    )


def delong_holm_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong tests of each model's AUC against the best baseline, Holm-adjusted for five comparisons per series."""
    tests_df = significance.compare_with_best_baseline(
        _read_scored_days(spark, data_dir, report.MIN_DAYS_PER_LABEL)
    )
    return tests_df.filter(~is_baseline()).select(
        *SERIES_CANDIDATE, "best_baseline", "delta_auc", "p_value", "p_holm"
    )


def accuracy_binomial_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each candidate's accuracy exceeds the majority-class rate."""
    tests_df = significance.with_accuracy_test(
        metrics.compute_metrics(_read_scored_days(spark, data_dir))
    )
    return tests_df.selectExpr(
        *SERIES_CANDIDATE, "n_days", "n_hits", "base_rate", "accuracy_p AS p_value"
    )


def backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's daily position, returns after costs, equity and drawdown for a long/flat strategy."""
    ledger_df = backtest.with_ledger(_read_scored_days(spark, data_dir))
    return ledger_df.select(
        *SERIES_CANDIDATE,
        DATE_COL,
        "held",
        "gross",
        "cost",
        "net",
        "equity",
        "drawdown",
    )


def backtest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each candidate's backtest performance after costs, with and without short selling."""
    group_keys = [*SERIES_CANDIDATE, "allow_short"]
    scenarios_df = _read_scored_days(spark, data_dir).withColumn(
        "allow_short", expr("explode(array(false, true))")
    )
    return (
        backtest.with_ledger(scenarios_df, keys=group_keys)
        .groupBy(*group_keys)
        .agg(*backtest.performance())
    )


def sharpe_vs_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's Sharpe ratio gain over buy-and-hold, with a paired block-bootstrap interval."""
    sharpe_gain = bootstrap.sharpe_gain()
    ledger_df = backtest.with_ledger(_read_scored_days(spark, data_dir))
    summary_df = ledger_df.groupBy(*SERIES_CANDIDATE).agg(
        backtest.delta_sharpe(), bootstrap.days_for(sharpe_gain)
    )
    intervals_df = bootstrap.with_intervals(
        summary_df.dropna(subset="delta_sharpe"), [sharpe_gain]
    )
    return intervals_df.withColumnsRenamed(
        {"sharpe_gain_low": "delta_low", "sharpe_gain_high": "delta_high"}
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and return its tests, lower confidence bounds, backtest results and per-series conclusion."""
    workspace = Workspace.scratch(spark, data_dir)
    return reporting.report(workspace, workspace.source("forecasts")).select(
        *SERIES_CANDIDATE,
        "kind",
        "auc",
        "best_baseline",
        "accuracy_p",
        "brier_skill",
        "sharpe",
        "p_holm",
        "auc_low",
        when(~is_baseline(), col("delta_low")).alias("delta_low"),
        "sharpe_gain_low",
        "significant",
        "no_skill",
    )


def panel_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all series as one panel, with bootstrap intervals that resample by date."""
    workspace = Workspace.scratch(spark, data_dir)
    delta_cols = (
        when(~is_baseline(), col(name)).alias(name)
        for name in ("delta_low", "delta_high")
    )
    return reporting.report_panel(workspace, workspace.source("forecasts")).select(
        "candidate",
        "kind",
        col("n_days").alias("n_rows"),
        "auc",
        "auc_low",
        "auc_high",
        "best_baseline",
        *delta_cols,
        "p_holm",
        "sharpe",
        "sharpe_gain_low",
        "sharpe_gain_high",
        "significant",
        "no_skill",
    )


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five boolean findings per model: significant, above chance, accurate, skilful and profitable."""
    report_df = report.evaluate(
        _read_scored_days(spark, data_dir, report.MIN_DAYS_PER_LABEL)
    )
    return report_df.filter(~is_baseline()).select(
        *SERIES_CANDIDATE, *report.FINDINGS, "no_skill"
    )


def export_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the predictions to CSV and JSON Lines, then read them back."""
    workspace = Workspace.scratch(spark, data_dir)
    return reporting.export(workspace, workspace.source("forecasts"))


def publish_run_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all ROC, window AUC, reliability and equity curve points, plus each model's top features."""
    workspace = Workspace.scratch(spark, data_dir)
    return reporting.publish_curves(
        workspace, workspace.source("forecasts"), workspace.source("model_versions")
    )
