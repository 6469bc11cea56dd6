"""Tests for the model lifecycle, from a tracked training run through release to prediction logging."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from morrowcast.columns import FEATURES
from morrowcast.plans import monitoring
from morrowcast.sources.store import Table
from tests import made_up

REQUEST_BODY = {"features": dict.fromkeys(FEATURES, 0.5)}
ROLLING_SETTINGS = made_up.SMALL_MODEL_SETTINGS.changed(
    {"validation": {"train_mode": "rolling", "rolling_rows": 200}}
)


def fail_on_commit(monkeypatch, table_name):
    original_commit = Table._commit

    def failing_commit(self, metadata):
        if self.path.endswith(table_name):
            raise InterruptedError("stopped by the test")
        original_commit(self, metadata)

    monkeypatch.setattr(Table, "_commit", failing_commit)


@pytest.fixture(scope="module")
def rows():
    return pd.concat(
        [
            made_up.feature_rows(*args)
            for args in ((1, 300, 60, 4), (2, 150, 40), (3, 9, 0))
        ]
    )


def test_drift_results_get_unique_increasing_run_ids(spark, workspace_with):
    workspace = workspace_with()
    for day in (1, 2):
        drift_results_df = spark.range(0, 9, 1, 3).selectExpr(
            "id AS series_id",
            f"date'2025-01-0{day}' AS current_end",
            "0D AS drifted_share",
            "false AS prediction_drift",
            "false AS alert",
            "'' AS reasons",
        )
        monitoring.record_verdicts(workspace, drift_results_df)
    history = monitoring.get_drift_log(workspace).read().orderBy("run_id").collect()
    assert (
        len({row.run_id for row in history}) == 18
        and [row.current_end.day for row in history] == [1] * 9 + [2] * 9
    )
