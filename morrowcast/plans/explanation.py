"""Compute feature importance for each series' models on out-of-sample data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from morrowcast.columns import SERIES_COL
from morrowcast.functions.expressions import string_array_literal
from morrowcast.operators.explain import (
    rank_contributions,
    shapley_values,
    shuffle_importance,
)
from morrowcast.operators.features import get_feature_columns, get_training_rows
from morrowcast.operators.fitting import Fitter, get_full_history_ranges
from morrowcast.operators.forecasts import SERIES_CANDIDATE
from morrowcast.operators.splits import has_both_labels, is_development, build_timelines
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.workspace import Workspace


def explain(
    workspace: Workspace,
    features_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tuned_params: DataFrame | None = None,
) -> DataFrame:
    """Refit the models named in ``settings.explanation`` on the development period and explain all later days.

    ``tuned_params`` may supply ``params`` per series and candidate; otherwise the defaults apply. Writes the models,
    the Shapley and permutation importances, the daily Shapley values and the latest day's ranking under ``explain/``.
    Returns both importances per series, candidate and feature, for the series with both labels in both periods.
    """
    feature_cols = get_feature_columns(features_df)
    in_development = is_development(settings.validation)
    df = materialize(get_training_rows(features_df, feature_cols))
    timelines = build_timelines(df, settings.validation).filter(
        has_both_labels("n_development", "n_rows")
    )
    ranges = materialize(get_full_history_ranges(timelines, "n_development"))
    fit_tasks = ranges.withColumn(
        "candidate", explode(string_array_literal(settings.explanation.models))
    )
    if tuned_params is not None:
        fit_tasks = fit_tasks.join(
            tuned_params.select(*SERIES_CANDIDATE, "params"), SERIES_CANDIDATE
        )
    fitter = Fitter(settings, feature_cols).sized_for(workspace.spark, ranges.count())
    models = workspace.table("explain/models").replace(
        fitter.models(df.filter(in_development), fit_tasks)
    )

    holdout_df = df.filter(~in_development).join(ranges, SERIES_COL, "left_semi")
    daily_shapley = shapley_values(
        holdout_df, df.filter(in_development), models, settings, feature_cols
    )

    def write_shapley_importance() -> DataFrame:
        ranked = rank_contributions(
            workspace.table("explain/daily_shapley").replace(daily_shapley)
        )
        ranked = workspace.table("explain/shapley_importance").replace(ranked)
        latest = ranked.select(
            *SERIES_CANDIDATE,
            "latest_date",
            "latest_rank",
            "feature",
            "latest_shap",
            "unit",
        )
        workspace.table("explain/latest_day").replace(latest)
        return ranked

    def write_permutation_importance() -> DataFrame:
        return workspace.table("explain/shuffle_importance").replace(
            shuffle_importance(holdout_df, models, settings, feature_cols)
        )

    shapley_df, permutation_df = run_concurrently(
        workspace.spark, write_shapley_importance, write_permutation_importance
    )
    return (
        permutation_df.join(shapley_df, [*SERIES_CANDIDATE, "feature"], "left")
        .withColumn("unit", F.max("unit").over(Window.partitionBy(*SERIES_CANDIDATE)))
        .fillna({"mean_abs_shap": 0.0})
        .select(
            *SERIES_CANDIDATE,
            "feature",
            "n_days",
            "unit",
            "is_kept",
            "importance_mean",
            "importance_std",
            "mean_abs_shap",
        )
    )
