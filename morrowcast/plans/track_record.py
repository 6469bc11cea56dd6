"""Log the daily forecasts of deployed models and evaluate them against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from morrowcast.columns import DATE_COL, FEATURES, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.functions.rolling import ahead
from morrowcast.operators.features import unlabelled_features
from morrowcast.operators.groups import pack_features
from morrowcast.operators.metrics import compute_metrics
from morrowcast.operators.registry import SERIES_ALIAS, with_version_as_of
from morrowcast.operators.scoring import score_by_model_id
from morrowcast.runtime import materialize
from morrowcast.sources.store import Table

_FORECAST_KEYS = [*SERIES_ALIAS, DATE_COL]
_DECIMALS = 9


def _get_due_forecasts(
    history_df: DataFrame, events_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return one row per day with complete features and per alias that had a version registered by end of day."""
    alias_start_df = (
        versions_df.dropna(subset="model_alias")
        .groupBy(*SERIES_ALIAS)
        .agg(F.min("registered_at").alias("since"))
    )
    day_end = expr(
        f"cast({DATE_COL} AS timestamp_ntz) + INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )
    features_df = pack_features(
        unlabelled_features(history_df, events_df), FEATURES
    ).withColumn("day_end", day_end)
    return (
        features_df.join(alias_start_df, SERIES_COL)
        .filter("since <= day_end")
        .drop("since")
    )


def update_log(
    log_table: Table,
    history_df: DataFrame,
    events_df: DataFrame,
    versions_df: DataFrame,
) -> None:
    """Insert missing forecasts into ``log_table`` and backfill pending labels once the next close is known.

    Each forecast uses the highest version of its alias registered by that day. The logged version and probability
    are immutable, even if prices or the registry change later. All changes go into a single upsert, so an
    interrupted or repeated run creates no duplicates.
    """
    history_df = materialize(history_df)
    due_df = _get_due_forecasts(history_df, events_df, versions_df)
    if log_table.exists:
        due_df = due_df.join(log_table.read(), _FORECAST_KEYS, "left_anti")
    versioned_df = materialize(
        with_version_as_of(materialize(due_df), versions_df, "day_end", DATE_COL)
    )
    forecasts_df = score_by_model_id(versioned_df, versions_df, DATE_COL).select(
        *_FORECAST_KEYS,
        "version_no",
        "candidate",
        F.round("proba_up", _DECIMALS).alias("proba"),
    )
    labels_df = history_df.select(
        *SERIES_DATE_KEY, (ahead("price_return") > 0).cast("int").alias("label")
    )
    updates_df = forecasts_df.join(labels_df, SERIES_DATE_KEY)
    if log_table.exists:
        pending_df = log_table.read().filter("label IS NULL").drop("label")
        updates_df = updates_df.unionByName(
            pending_df.join(labels_df.dropna(subset="label"), SERIES_DATE_KEY)
        )
    # Model versions without parameters produce a null probability, so drop those rows.
    log_table.upsert(materialize(updates_df).dropna(subset="proba"), _FORECAST_KEYS)


def summarize(log_df: DataFrame) -> DataFrame:
    """Count labelled and pending forecasts per series and alias, and compute metrics for the labelled ones."""
    count_aggs = to_aliased_columns(
        n_settled="count(label)",
        n_pending="count_if(label IS NULL)",
        n_versions="count(DISTINCT version_no)",
    )
    mean_aggs = to_aliased_columns(up_share="avg(label)", mean_proba="avg(proba)")
    metrics_df = compute_metrics(
        log_df.dropna(subset="label"), SERIES_ALIAS, *mean_aggs
    )
    summary_metrics_df = metrics_df.select(
        *SERIES_ALIAS, "up_share", "mean_proba", "accuracy", "auc", "brier"
    )
    return (
        log_df.groupBy(*SERIES_ALIAS)
        .agg(*count_aggs)
        .join(summary_metrics_df, SERIES_ALIAS, "left")
    )


def track(
    history_df: DataFrame, events_df: DataFrame, versions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Update ``<output_dir>/log`` from a cleaned price history, then write and return ``<output_dir>/summary``."""
    log_table = Table(history_df.sparkSession, f"{output_dir}/log")
    update_log(log_table, history_df, events_df, versions_df)
    return Table(log_table.spark, f"{output_dir}/summary").replace(
        summarize(log_table.read())
    )
