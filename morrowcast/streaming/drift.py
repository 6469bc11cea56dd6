"""Streaming drift detection on incoming feature rows."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from morrowcast.columns import DATE_COL, FEATURES, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.numeric import all_finite
from morrowcast.operators.drift import (
    compare_windows,
    summarize_drift,
    build_drift_windows,
    get_monitored_features,
)
from morrowcast.plans.monitoring import record_verdicts
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.store import Table
from morrowcast.sources.workspace import Workspace
from morrowcast.streaming.inbox import for_each_batch
from morrowcast.streaming.state import (
    SERIES_STATE_TTL,
    with_state_offload,
    with_series_history,
)


def get_drift_status_table(workspace: Workspace) -> Table:
    """Return the table holding the latest drift status of each series."""
    return workspace.table("stream/drift_verdicts")


def watch_drift(
    workspace: Workspace,
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    idle: timedelta = SERIES_STATE_TTL,
) -> DataStreamWriter:
    """Upsert the drift status of each series changed by a batch, and append it to the drift history and alerts.

    State retains only the days that can still fall into a drift window. Late rows are merged in date order.
    """
    config = settings.monitoring
    status_table = get_drift_status_table(workspace)
    n_days = config.reference_rows and max(
        config.current_rows + config.reference_rows, config.min_rows
    )

    def merge_by_date(records: np.ndarray) -> np.ndarray:
        _, first_indices = np.unique(records[DATE_COL], return_index=True)
        return records.take(first_indices[-(n_days or len(records)) :])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        test_results = compare_windows(
            build_drift_windows(batch_df, config),
            get_monitored_features(config),
            config,
        )
        status_df = materialize(summarize_drift(test_results, config))
        run_concurrently(
            workspace.spark,
            lambda: status_table.upsert(status_df, [SERIES_COL], tag=tag),
            lambda: record_verdicts(workspace, status_df, tag),
        )

    valid_df = rows.select(*SERIES_DATE_KEY, *FEATURES).filter(all_finite(*FEATURES))
    history_df = with_series_history(
        valid_df, [], merge_by_date, FEATURES, n_days, idle
    )
    return for_each_batch(
        workspace,
        "drift",
        history_df,
        with_state_offload(process_batch, workspace.table("state/drift"), status_table),
    )
