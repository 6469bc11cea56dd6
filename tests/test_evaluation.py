from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from morrowcast.functions.tails import binomial_tail, chi_squared_tail, normal_two_sided
from morrowcast.operators import metrics
from morrowcast.queries import evaluation
from tests import brute_force, made_up
from tests.compare import assert_rows_equal


def make_predictions_df(spark, label, proba, next_return=0.0):
    columns = {
        "series_id": 1,
        "candidate": "logistic",
        "trade_date": made_up.days(0, len(proba)),
        "label": label,
        "proba": proba,
    }
    return spark.createDataFrame(pd.DataFrame(columns | {"next_return": next_return}))


def test_macro_scores_count_an_unpredicted_class_as_zero(spark):
    row = metrics.compute_metrics(
        make_predictions_df(spark, [0, 0, 0, 1], [0.1, 0.2, 0.3, 0.4])
    ).first()
    assert (row.accuracy, row.macro_precision, row.macro_recall, row.auc) == (
        0.75,
        0.375,
        0.5,
        1,
    )
    row = metrics.compute_metrics(
        make_predictions_df(spark, [1, 1], [0.5, 0.5])
    ).first()
    assert (row.macro_f1, row.brier, row.auc) == (1, 0.25, None)


def test_tail_probabilities_are_accurate_at_extreme_values(spark):
    tails_df = spark.range(1).select(
        normal_two_sided(lit(-9.0)),
        chi_squared_tail(lit(80.0), lit(2)),
        binomial_tail(lit(90), lit(100), lit(0.5)),
    )
    expected = [
        math.erfc(9 / 2**0.5),
        math.exp(-40),
        sum(math.comb(100, k) for k in range(90, 101)) / 2**100,
    ]
    assert list(tails_df.first()) == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.fixture(scope="module")
def predictions():
    """Five series: 1 has a skilled model, 2 has none, 3 is shorter than a bootstrap block, 4 has one class and 5 one day."""
    single_class = made_up.make_predictions(4, 30).assign(label=1)
    # One of five random models often looks skilled by chance, so pair each forecast with both labels instead.
    first_half = made_up.make_predictions(2, 75)
    no_skill = pd.concat(
        [
            first_half,
            first_half.assign(
                label=1 - first_half.label, next_return=-first_half.next_return
            ),
        ]
    ).assign(trade_date=made_up.days(0, 150))
    frames = [
        made_up.make_predictions(1, 150, logistic=1.0),
        no_skill,
        made_up.make_predictions(3, 12),
        single_class,
        made_up.make_predictions(5, 1),
    ]
    return pd.concat(frames)


@pytest.fixture(scope="module")
def workspace(workspace_with, predictions):
    incomplete_rows = predictions.head(3).assign(
        trade_date=made_up.days(3, 0), proba_svm=np.nan
    )
    versions = [
        made_up.make_model_version(1, 4, "champion", "persistence"),
        made_up.make_model_version(1, 7, None, "logistic"),
    ]
    forecasts = pd.concat([predictions, predictions.iloc[::5], incomplete_rows]).sample(
        frac=1, random_state=0
    )
    return workspace_with(forecasts=forecasts, model_versions=versions)


def net_returns(rows, candidate):
    positions = (rows[f"proba_{candidate}"] >= 0.5).to_numpy().astype(float)
    return positions * rows.next_return.to_numpy() - 0.0005 * np.abs(
        np.diff(positions, prepend=0)
    )


def sharpe_ratio(returns):
    return (
        returns.mean() / returns.std(ddof=1) * 252**0.5
        if returns.std(ddof=1) >= 1e-12
        else 0.0
    )


def assert_bootstrap_interval(low, high, statistic_fn, n_days):
    """Assert that the bounds fall within the 1-5% and 95-99% quantiles of a brute-force block bootstrap."""
    quantiles = np.nanquantile(
        [
            statistic_fn(indices)
            for indices in brute_force.iter_block_bootstrap_indices(n_days, 4000)
        ],
        [0.01, 0.05, 0.95, 0.99],
    )
    assert (
        quantiles[0] - 1e-9 <= low <= quantiles[1] + 1e-9
        and quantiles[2] - 1e-9 <= high <= quantiles[3] + 1e-9
    )


def collect_logistic_results(query, workspace, predictions):
    result = (
        query(workspace.spark, workspace.data_dir)
        .where("candidate = 'logistic'")
        .collect()
    )
    return [
        (row, predictions[predictions.series_id == row.series_id])
        for row in sorted(result)
    ]


def test_bootstrap_intervals_for_auc_and_accuracy(workspace, predictions):
    results = collect_logistic_results(
        evaluation.bootstrap_intervals, workspace, predictions
    )
    assert [row.series_id for row, _ in results] == [1, 2, 3]
    for row, forecasts in results:
        label, proba = forecasts.label.to_numpy(), forecasts.proba_logistic.to_numpy()
        assert row.auc == pytest.approx(brute_force.auc(label, proba))
        assert_bootstrap_interval(
            row.auc_low,
            row.auc_high,
            lambda i: brute_force.auc(label[i], proba[i]),
            len(forecasts),
        )
        assert_bootstrap_interval(
            row.accuracy_low,
            row.accuracy_high,
            lambda i: np.mean((proba[i] >= 0.5) == label[i]),
            len(forecasts),
        )


def test_paired_bootstrap_interval_for_auc_delta(workspace, predictions):
    for row, forecasts in collect_logistic_results(
        evaluation.compare_to_baseline, workspace, predictions
    ):
        label, model_proba, baseline_proba = (
            forecasts[name].to_numpy()
            for name in ("label", "proba_logistic", f"proba_{row.best_baseline}")
        )

        def compute_auc_delta(indices):
            return brute_force.auc(
                label[indices], model_proba[indices]
            ) - brute_force.auc(label[indices], baseline_proba[indices])

        assert row.delta_auc == pytest.approx(compute_auc_delta(slice(None)))
        assert_bootstrap_interval(
            row.delta_low, row.delta_high, compute_auc_delta, len(forecasts)
        )


def test_auc_delta_is_exactly_zero_when_ranking_matches_baseline(spark, workspace_with):
    rows = made_up.make_predictions(1, 60, persistence=2.0)
    data_dir = workspace_with(
        forecasts=rows.assign(proba_svm=0.1 + rows.proba_persistence / 3)
    ).data_dir
    assert evaluation.compare_to_baseline(spark, data_dir).where(
        "candidate = 'svm'"
    ).first()[2:] == ("persistence", 0, 0, 0)
    assert (
        evaluation.delong_holm_tests(spark, data_dir)
        .where("candidate = 'svm'")
        .first()
        .p_value
        == 1
    )


def test_paired_bootstrap_interval_for_sharpe_delta(workspace, predictions):
    results = collect_logistic_results(
        evaluation.sharpe_vs_buy_and_hold, workspace, predictions
    )
    assert [row.series_id for row, _ in results] == [1, 2, 3, 4]
    for row, forecasts in results:
        model_returns, baseline_returns = net_returns(
            forecasts, "logistic"
        ), net_returns(forecasts, "buy_and_hold")
        assert row.delta_sharpe == pytest.approx(
            sharpe_ratio(model_returns) - sharpe_ratio(baseline_returns)
        )
        assert_bootstrap_interval(
            row.delta_low,
            row.delta_high,
            lambda i: sharpe_ratio(model_returns[i])
            - sharpe_ratio(baseline_returns[i]),
            len(forecasts),
        )


def test_platt_calibration_matches_reference_fit(workspace, predictions):
    results = collect_logistic_results(
        evaluation.platt_calibration, workspace, predictions
    )
    assert [row.series_id for row, _ in results] == [1, 2, 3]
    for row, forecasts in results:
        n_positive = forecasts.label.sum()
        n_negative = (1 - forecasts.label).sum()
        design_matrix = np.column_stack(
            [forecasts.proba_logistic, np.ones(len(forecasts))]
        )
        coefficients = brute_force.fit_penalised_irls(
            design_matrix,
            np.where(
                forecasts.label,
                (n_positive + 1) / (n_positive + 2),
                1 / (n_negative + 2),
            ),
            np.zeros(2),
        )
        brier = np.mean(
            (brute_force.sigmoid(design_matrix @ coefficients) - forecasts.label) ** 2
        )
        assert (row.n_days, row.slope, row.intercept, row.brier_after) == pytest.approx(
            (len(forecasts), *coefficients, brier)
        )


def test_evaluation_report_matches_component_queries(spark, workspace):
    report_df = evaluation.evaluation_report(spark, workspace.data_dir)
    components = [
        (evaluation.bootstrap_intervals, "auc_low", "auc_low"),
        (evaluation.compare_to_baseline, "delta_low", "delta_low"),
        (evaluation.delong_holm_tests, "p_holm", "p_holm"),
        (evaluation.sharpe_vs_buy_and_hold, "delta_low", "sharpe_gain_low"),
        (evaluation.accuracy_binomial_test, "p_value", "accuracy_p"),
        (evaluation.probability_scores, "brier_skill", "brier_skill"),
        (evaluation.leaderboard, "sharpe", "sharpe"),
    ]
    for query, query_column, report_column in components:
        expected_df = (
            query(spark, workspace.data_dir)
            .where("series_id < 4")
            .selectExpr("series_id", "candidate", f"{query_column} AS {report_column}")
        )
        assert_rows_equal(
            report_df.select("series_id", "candidate", report_column).dropna(),
            expected_df,
        )
