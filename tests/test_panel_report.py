"""Tests for the panel evaluation report (all series pooled), against reference loops over the same resamples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from morrowcast.queries.evaluation import panel_evaluation_report
from morrowcast.queries.sql import get_query_sql
from morrowcast.settings import DEFAULT_SETTINGS
from tests import made_up

SETTINGS = DEFAULT_SETTINGS.changed({"evaluation": {"resamples": 120}})


@pytest.fixture(scope="module")
def rows():
    return pd.concat(
        made_up.make_predictions(
            series_id, 30 + 25 * series_id, forest=0.8, stratified=0.1
        )
        for series_id in range(4)
    )


@pytest.fixture(scope="module")
def workspace(workspace_with, rows):
    incomplete = made_up.make_predictions(9, 200).assign(proba_svm=np.nan)
    return workspace_with(
        forecasts=pd.concat([rows, rows[::5], incomplete]).sample(
            frac=1, random_state=0
        )
    )


def sharpe_ratio(net_returns) -> float:
    return (
        net_returns.mean() / net_returns.std(ddof=1) * 252**0.5
        if net_returns.std(ddof=1) > 1e-12
        else 0.0
    )


def test_report_is_empty_when_a_class_has_too_few_rows(spark, workspace_with):
    single_positive = made_up.make_predictions(1, 9).assign(label=[1] + [0] * 8)
    assert (
        panel_evaluation_report(
            spark, workspace_with(forecasts=single_positive).data_dir
        ).collect()
        == []
    )
