"""Query tests on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from morrowcast.columns import CANDIDATES
from morrowcast.queries import evaluation, explanation, monitoring, quality, validation
from tests import made_up

DAYS = made_up.days(0, 5)


def collect_rounded(df, *columns, where="true"):
    """Collect sorted rows as tuples, rounding floats so they can be compared with decimal literals."""
    selected_df = df.where(where).select(*columns or "*")
    sorted_rows = selected_df.orderBy(*selected_df.columns).collect()
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in sorted_rows
    ]


def collect_svm_rows(df):
    return collect_rounded(df.where("candidate = 'svm'").drop("series_id", "candidate"))


def make_model_input(feature, weight=None, clip_high=None):
    return {
        "feature": feature,
        "clip_high": clip_high,
        "center": 0.0,
        "divisor": 2.0,
        "weight": weight,
    }


@pytest.fixture(scope="module")
def predicted(workspace_with):
    """Workspace with five days of forecasts in two windows, identical for all candidates, and four model versions."""
    probabilities = {f"proba_{name}": [0.9, 0.6, 0.6, 0.2, 0.4] for name in CANDIDATES}
    forecasts = made_up.make_predictions(1, 5).assign(
        window_no=[0, 0, 0, 0, 1],
        label=[1, 1, 0, 0, 1],
        next_return=[0.1005, 0.1, -0.5, -0.1, 0.1],
        **probabilities,
    )
    gains = [("macd", 1.0), ("spread", 5.0), ("macd", 2.0)]
    leaf = {"leaf_value": 0.5}
    split = {"threshold": 0.0, "left_no": 1, "right_no": 2}
    forest_inputs = [make_model_input(name) for name in ("macd", "spread", "rsi_14")]
    stumps = [
        {"tree_no": tree, "node_no": node}
        | (leaf if node else split | {"feature": name, "gain": gain})
        for tree, (name, gain) in enumerate(gains)
        for node in range(3)
    ]
    versions = [
        made_up.make_model_version(
            1, 1, "champion", "logistic", inputs=[make_model_input("macd", 9.0)]
        ),
        made_up.make_model_version(
            1,
            2,
            "champion",
            "logistic",
            inputs=[make_model_input("spread", 0.5), make_model_input("macd", -0.5)],
        ),
        made_up.make_model_version(1, 3, "challenger", "majority"),
        made_up.make_model_version(
            1, 4, "champion", "forest", inputs=forest_inputs, nodes=stumps
        ),
    ]
    return workspace_with(
        forecasts=pd.concat([forecasts, forecasts[:2]]), model_versions=versions
    )


def test_roc_curve(spark, predicted):
    points = collect_svm_rows(evaluation.roc_curve(spark, predicted.data_dir))
    assert points == [
        (0.2, 1, 1),
        (0.4, 0.5, 1),
        (0.6, 0.5, 0.666666667),
        (0.9, 0, 0.333333333),
    ]


def test_reliability_bins(spark, predicted):
    # The nine bin edges are 0.2 twice, 0.4 twice and 0.6 five times.
    bins = collect_svm_rows(evaluation.reliability_bins(spark, predicted.data_dir))
    assert bins == [(0, 1, 0.2, 0), (2, 1, 0.4, 1), (4, 2, 0.6, 0.5), (9, 1, 0.9, 1)]


def test_window_metrics(spark, predicted):
    assert collect_svm_rows(evaluation.window_metrics(spark, predicted.data_dir)) == [
        (0, DAYS[0], DAYS[3], 4, 0.75, 0.875, 0.875, 0.875, 0.875),
        (1, DAYS[4], DAYS[4], 1, 0.0, None, 0.875, 0.875, 0.875),
    ]


def test_top_features(spark, predicted):
    ranked_df = explanation.top_features(spark, predicted.data_dir).drop(
        "series_id", "candidate"
    )
    assert collect_rounded(ranked_df, where="model_id > 1001") == [
        (1002, 1, "macd", 0.5, -0.5),
        (1002, 2, "spread", 0.5, 0.5),
        (1004, 1, "spread", 0.625, None),
        (1004, 2, "macd", 0.375, None),
        (1004, 3, "rsi_14", 0.0, None),
    ]


def test_published_curves(spark, predicted):
    curves_df = evaluation.publish_run_curves(spark, predicted.data_dir)
    expected_counts = {
        "roc": 9 * 4,
        "window_auc": 9 * 2,
        "reliability": 5 * 4,
        "equity": 6 * 5,
        "top_features": 2 + 3,
    }
    assert dict(curves_df.groupBy("curve").count().collect()) == expected_counts
    second_points_df = curves_df.where("candidate = 'logistic' AND point_no = 1")
    assert collect_rounded(
        second_points_df.drop("series_id", "candidate", "point_no")
    ) == [
        ("equity", DAYS[1], None, None, 1.21),
        ("reliability", None, None, 0.4, 1),
        ("roc", None, None, 0.5, 0.666666667),
        ("top_features", None, "spread", None, 0.5),
        ("window_auc", DAYS[4], None, None, None),
    ]


@pytest.fixture(scope="module")
def priced(workspace_with):
    """Data directory with two series: a long one with a bad lag column, and a short, out-of-order one that violates the data contract."""
    long_series = made_up.price_days(1, 40, 0)
    short_series = made_up.price_days(0, 0, 6)
    long_series.loc[[5, 35], "price_lag_1"] += [3.0, 0.25]
    short_series = short_series.assign(
        trade_date=[DAYS[0], DAYS[2], DAYS[1], DAYS[1], None, DAYS[3]],
        price=[np.nan, 70, 70, 70, 70, 70],
        fx_index=[10.0, 10, 10, 10, 10, 95],
        event_flag=[1, 0, 2, 0, 1, 0],
        event_type=["war", "none", "War", "none", "war", None],
    )
    return workspace_with(price_days=pd.concat([long_series, short_series])).data_dir


def test_derivation_gap(spark, priced):
    assert collect_rounded(quality.derivation_gap(spark, priced)) == [
        (0, 0, 0, False),
        (1, 9, 0.25, True),
    ]


def test_dataset_profile(spark, priced):
    assert collect_rounded(quality.dataset_profile(spark, priced))[0] == (
        0,
        5,
        DAYS[0],
        DAYS[3],
        2,
        "none=2|War=1|war=1",
    )


def test_violation_summary(spark, priced):
    assert collect_rounded(quality.violation_summary(spark, priced)) == [
        (0, "fx_index", "in_range", 4, 0, 1, 2),
        (0, "price", "not_null", 1, 0, None, None),
        (0, "trade_date", "unique", 2, 2, 3, None),
    ]


def test_arrival_order_breaks(spark, priced):
    assert collect_rounded(quality.arrival_order_breaks(spark, priced)) == [
        (0, 2, DAYS[1], DAYS[2]),
        (0, 3, DAYS[1], DAYS[1]),
    ]


@pytest.fixture(scope="module")
def featured(workspace_with):
    """Data directory with 48 development and two out-of-sample days of alternating labels. ``lag_ret_1`` predicts the label from day 16 on."""
    label = np.arange(50) % 2.0
    rows = made_up.feature_rows(1, 48, 2).assign(
        label=label,
        next_return=label - 0.5,
        lag_ret_1=np.where(np.arange(50) < 16, 0.5 - label, label - 0.5),
        lag_ret_3=[*range(0, 4800, 100), -7.0, 9999.0],
        macd=[0.0, 8.0] * 24 + [9.0, 1.0],
        spread=[1.0] * 48 + [1.0, 3.5],
    )
    misaligned_rows = made_up.feature_rows(2, 0, 4).assign(
        label=[1, 1, np.nan, np.nan], next_return=[0, np.nan, 0.5, np.nan]
    )
    model = made_up.make_model_version(
        1,
        1,
        None,
        "logistic",
        inputs=[make_model_input("macd", -1.0, 4.0), make_model_input("spread", 1.0)],
    )
    return workspace_with(
        feature_rows=pd.concat([rows, rows[:3], misaligned_rows]),
        model_versions=[model],
    ).data_dir


def test_label_alignment_errors(spark, featured):
    assert collect_rounded(quality.label_alignment_errors(spark, featured)) == [
        (2, DAYS[0], 1, 0, 0, "mismatch"),
        (2, DAYS[1], 1, None, None, "no_next_return"),
        (2, DAYS[2], None, 0.5, 1, "mismatch"),
    ]


def test_split_profile(spark, featured):
    assert collect_rounded(validation.split_profile(spark, featured)) == [
        (1, "development", 48, date(2023, 10, 25), date(2023, 12, 29), 0.5),
        (1, "out_of_sample", 2, DAYS[0], DAYS[1], 0.5),
        (2, "out_of_sample", 1, DAYS[0], DAYS[0], 1),
    ]


def test_baseline_cross_validation(spark, featured):
    # The persistence baseline is always wrong in the first fold and always right in the other four.
    assert collect_rounded(validation.baseline_cross_validation(spark, featured)) == [
        (1, "buy_and_hold", 5, 0.5, 0),
        (1, "majority", 5, 0.5, 0),
        (1, "persistence", 5, 0.8, 0.4),
    ]


def test_shap_importance(spark, featured):
    # Clipped at 4, macd averages 2 and contributes -1 and then 0.5; spread contributes 0 and then 1.25.
    ranked_rows = collect_rounded(explanation.shap_importance(spark, featured))
    assert ranked_rows == [
        (1, "macd", 0.75, 0.5, 1, 2),
        (1, "spread", 0.625, 1.25, 2, 1),
    ]


def test_latency_histogram(spark, workspace_with):
    log = [
        {"log_id": n, "latency_seconds": latency}
        for n, latency in enumerate([-1.0, 0.005, 0.3, 2.0, np.nan, None])
    ]
    histogram_df = monitoring.latency_histogram(
        spark, workspace_with(serving_log=log * 2).data_dir
    )
    assert [row[2:] for row in collect_rounded(histogram_df)] == [
        (n, 4, 1.305) for n in (1, 1, 2, 2, 2, 2, 2, 2, 3, 3)
    ]
