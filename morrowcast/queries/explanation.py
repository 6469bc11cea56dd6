"""Model explainability queries: feature importance and SHAP values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import DATE_COL, SERIES_COL, SERIES_DATE_KEY, TREE_MODELS
from morrowcast.operators import explain
from morrowcast.operators.features import get_complete_rows
from morrowcast.operators.forecasts import SERIES_CANDIDATE
from morrowcast.operators.registry import get_latest_models
from morrowcast.operators.splits import is_development
from morrowcast.plans import explanation
from morrowcast.queries.validation import read_labelled_rows
from morrowcast.sources.tables import read_table
from morrowcast.sources.workspace import Workspace

_EXPLAINABLE_MODELS = ("logistic", *TREE_MODELS)


def _read_periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the out-of-sample rows to explain and the development rows to use as background data."""
    features_df = get_complete_rows(read_table(spark, data_dir, "feature_rows"))
    return features_df.filter(~is_development()), features_df.filter(is_development())


def _read_latest_models(
    spark: SparkSession, data_dir: str, *candidates: str, per_candidate: bool = False
) -> DataFrame:
    return get_latest_models(
        read_table(spark, data_dir, "model_versions"), candidates, per_candidate
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in out-of-sample AUC when each feature is shuffled, using the latest stored model per series."""
    test_df = read_labelled_rows(spark, data_dir).filter(~is_development())
    importance_df = explain.shuffle_importance(
        test_df, _read_latest_models(spark, data_dir, *_EXPLAINABLE_MODELS)
    )
    return importance_df.select(
        SERIES_COL,
        "feature",
        "base_auc",
        "importance_mean",
        "importance_std",
        "stands_out",
    )


def _compute_linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.linear_shapley(
        *_read_periods(spark, data_dir),
        _read_latest_models(spark, data_dir, "logistic"),
    )


def shap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each out-of-sample logistic regression forecast into per-feature log-odds contributions."""
    return _compute_linear_shap_values(spark, data_dir).select(
        *SERIES_DATE_KEY, "feature", "shap", "base_value"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each logistic model's features by mean absolute SHAP value and by their contribution on the latest day."""
    ranked_df = explain.rank_contributions(_compute_linear_shap_values(spark, data_dir))
    return ranked_df.select(
        SERIES_COL,
        "feature",
        "mean_abs_shap",
        "latest_shap",
        "overall_rank",
        "latest_rank",
    )


def shap_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact out-of-sample SHAP values for the latest forest and boosted-tree models in each series."""
    test_df, _ = _read_periods(spark, data_dir)
    shap_df = explain.ensemble_shapley(
        test_df, _read_latest_models(spark, data_dir, *TREE_MODELS, per_candidate=True)
    )
    return shap_df.select(
        *SERIES_CANDIDATE, DATE_COL, "feature", "shap", "base_value", "unit"
    )


def shap_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model-agnostic SHAP values for the predicted probability of the latest model in each series."""
    shap_df = explain.black_box_shapley(
        *_read_periods(spark, data_dir),
        _read_latest_models(spark, data_dir, *_EXPLAINABLE_MODELS),
    )
    return shap_df.selectExpr(
        *SERIES_DATE_KEY, "feature", "output AS proba", "shap", "base_value"
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of each registered model."""
    top_features_df = explain.top_inputs(
        read_table(spark, data_dir, "model_versions"), ["model_id", SERIES_COL]
    )
    return top_features_df.select(
        "model_id", "rank_no", *SERIES_CANDIDATE, "feature", "importance", "weight"
    )


def explain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit three models on each series' development period and return both importance measures per feature."""
    workspace = Workspace.scratch(spark, data_dir)
    return explanation.explain(workspace, workspace.source("feature_rows"))
