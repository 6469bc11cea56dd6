"""Drift monitoring for all series, and the daily job that ingests, forecasts and checks for drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.functions.expressions import to_aliased_columns, utc_now
from morrowcast.operators import drift
from morrowcast.operators.market import filter_valid_prices
from morrowcast.operators.registry import get_current_models
from morrowcast.operators.scoring import score
from morrowcast.plans.ingestion import ingest
from morrowcast.plans.serving import current_features, predict
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.store import Table
from morrowcast.sources.tables import TABLE_SCHEMAS, to_ddl
from morrowcast.sources.workspace import Workspace

_MAX_PARTITIONS = 4096


class DriftAlert(RuntimeError):
    """Raised when any series triggers a drift alert and ``fail_on_alert`` is set."""


def get_drift_log(workspace: Workspace) -> Table:
    """Return the append-only drift history table, which has one JSON line per series and run."""
    return workspace.table("drift/history.json")


def read_drift_history(workspace: Workspace) -> DataFrame:
    """Return the latest drift check for each series and day."""
    return drift.get_latest_checks(
        get_drift_log(workspace).read(to_ddl(TABLE_SCHEMAS["drift_runs"]))
    )


def record_verdicts(
    workspace: Workspace, drift_results: DataFrame, tag: str | None = None
) -> None:
    """Append the verdicts to the history, and those that raise an alert to ``drift/alerts.json``.

    Every verdict gets a ``run_id`` of its own, above those of all earlier checks.
    """
    history = get_drift_log(workspace)
    alerts = workspace.table("drift/alerts.json")
    row_offset = f"(monotonically_increasing_id() & {2**33 - 1}) * {_MAX_PARTITIONS} + spark_partition_id()"
    run_id = expr(f"shiftleft({history.version + 1}L, 40) + {row_offset}")
    records = drift_results.coalesce(_MAX_PARTITIONS).withColumns(
        {"run_id": run_id, "checked_at": utc_now()}
    )
    run_concurrently(
        workspace.spark,
        lambda: history.append(records.select(*TABLE_SCHEMAS["drift_runs"]), tag),
        lambda: alerts.append(
            records.filter("alert").select(
                SERIES_COL, "checked_at", "current_end", "reasons"
            ),
            tag,
        ),
    )


def monitor(
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    fail_on_alert: bool = False,
    features: DataFrame | None = None,
) -> DataFrame:
    """Test each series' features and champion model probabilities for drift, and return one result per series.

    Writes the individual tests, summary, history, alerts and the series with too few rows under ``drift/``.
    Pass ``features`` to avoid recomputing :func:`current_features`.
    """
    config = settings.monitoring
    features = (
        materialize(current_features(workspace)) if features is None else features
    )

    def check_drift() -> DataFrame:
        windows = score(
            drift.build_drift_windows(features, config),
            get_current_models(workspace.registry()),
        )
        columns = drift.round_columns(
            drift.get_monitored_features(config) | {drift.PREDICTION: "proba_up"}
        )
        test_results = workspace.table("drift/tests").replace(
            drift.compare_windows(windows, columns, config)
        )
        drift_results = workspace.table("drift/summary.json").replace(
            drift.summarize_drift(test_results, config)
        )
        record_verdicts(workspace, drift_results)
        return drift_results

    def report_short_series() -> None:
        series_dates = features.select(SERIES_COL, DATE_COL).unionByName(
            workspace.prices().select(SERIES_COL), allowMissingColumns=True
        )
        day_counts = series_dates.groupBy(SERIES_COL).agg(
            *to_aliased_columns(complete_days=f"count({DATE_COL})")
        )
        workspace.table("drift/too_short.json").replace(
            day_counts.filter(f"complete_days < {config.min_rows}")
        )

    summary, _ = run_concurrently(workspace.spark, check_drift, report_short_series)
    if fail_on_alert and (alert_count := summary.filter("alert").count()):
        raise DriftAlert(f"{alert_count} series drifted")
    return summary


def run_daily_cycle(
    workspace: Workspace, settings: Settings = DEFAULT_SETTINGS, end: date | None = None
) -> DataFrame:
    """Ingest, then forecast and check drift on the stored live prices. Returns one row per series with history."""
    new_row_counts = (
        ingest(workspace, end).groupBy(SERIES_COL).agg(count("*").alias("new_rows"))
    )
    features = materialize(current_features(workspace))
    forecasts, drift_results = run_concurrently(
        workspace.spark,
        lambda: predict(workspace, settings=settings, features=features),
        lambda: monitor(workspace, settings, features=features),
    )
    return (
        filter_valid_prices(workspace.prices())
        .groupBy(SERIES_COL)
        .agg(F.max(DATE_COL).alias("last_date"))
        .join(new_row_counts, SERIES_COL, "left")
        .join(forecasts, SERIES_COL, "left")
        .join(drift_results, SERIES_COL, "left")
        .fillna({"new_rows": 0})
        .select(
            SERIES_COL,
            "new_rows",
            "last_date",
            "as_of",
            "proba_up",
            "direction",
            "drifted_share",
            "alert",
        )
    )
