from __future__ import annotations

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from morrowcast.columns import FEATURES
from morrowcast.functions.tails import kolmogorov_smirnov_tail
from morrowcast.operators import drift
from morrowcast.plans import monitoring
from morrowcast.queries import monitoring as queries
from morrowcast.queries.sql import get_query_sql
from morrowcast.runtime import distribute_package
from morrowcast.settings import DEFAULT_SETTINGS
from tests import made_up
from tests.compare import assert_rows_equal, run_sql


def test_kolmogorov_smirnov_tail_matches_exact_enumeration(spark):
    distribute_package(spark)
    max_gaps = [
        np.abs(
            np.cumsum([7 if rank in first_sample_ranks else -4 for rank in range(11)])
        ).max()
        for first_sample_ranks in itertools.combinations(range(11), 4)
    ]
    p_values = (
        spark.range(29)
        .select("id", kolmogorov_smirnov_tail(col("id"), lit(4), lit(7)))
        .collect()
    )
    assert dict(p_values) == pytest.approx(
        {gap: np.mean(np.array(max_gaps) >= gap) for gap in range(29)}
    )
    (disjoint_p_value,) = (
        spark.range(1)
        .select(kolmogorov_smirnov_tail(lit(60 * 756), lit(60), lit(756)))
        .first()
    )
    assert disjoint_p_value == pytest.approx(2 / math.comb(816, 60), rel=1e-9, abs=0)


def test_low_cardinality_features_use_discrete_tests(spark, workspace_with):
    rng = np.random.default_rng(0)
    rows = made_up.feature_rows(1, 140, 60)
    for name, cardinality in (
        ("macd", 3),
        ("macd_hist", 4),
        ("rsi_14", 5),
        ("bb_width", 6),
    ):
        rows[name] = rng.integers(cardinality, size=200).astype(float)
    rows["mom_63"] = [0.0, 1.0] * 99 + [-0.0, 2.0]
    data_dir = workspace_with(feature_rows=rows).data_dir
    results = queries.drift_discrete(spark, data_dir).toPandas()
    assert_rows_equal(results, run_sql(data_dir, get_query_sql("drift_discrete")))
    assert set(results.method) == {
        "constant",
        "z_test",
        "chi_squared",
    } and "bb_width" not in set(results.feature)
    assert results.set_index("feature").p_value["mom_63"] == 0


def test_alerts_on_injected_drift_but_not_on_stable_series(spark):
    shifted_rows = made_up.feature_rows(2, 900, 60)
    shifted_rows.loc[900:, list(FEATURES[:12])] += 3
    features_df = made_up.table(
        spark,
        "feature_rows",
        pd.concat(
            [
                made_up.feature_rows(1, 120, 60),
                shifted_rows,
                made_up.feature_rows(3, 179, 0),
            ]
        ),
    )
    stable, drifted = (
        drift.summarize_drift(
            drift.compare_windows(
                drift.build_drift_windows(features_df), drift.get_monitored_features()
            )
        )
        .orderBy("series_id")
        .collect()
    )
    assert (stable.reference_rows, stable.alert, stable.prediction_drift) == (
        120,
        False,
        None,
    )
    assert (drifted.reference_rows, drifted.alert, drifted.current_start) == (
        756,
        True,
        made_up.TEST_START,
    )
    assert drifted.drifted_features.startswith(",".join(FEATURES[:12]))


def test_uses_distance_for_long_history_and_ks_test_for_short_history(
    spark, workspace_with
):
    data_dir = workspace_with(
        feature_rows=pd.concat(
            [made_up.feature_rows(1, 1001, 60), made_up.feature_rows(2, 300, 60)]
        )
    ).data_dir
    drift_df = queries.drift_against_history(spark, data_dir)
    distance_df = queries.drift_distance(spark, data_dir)
    ks_df = queries.drift_ks(spark, data_dir).drop("statistic")
    assert_rows_equal(
        drift_df.where("series_id = 1").select(distance_df.columns),
        distance_df.where("series_id = 1"),
    )
    assert_rows_equal(
        drift_df.where("method = 'kolmogorov_smirnov'").select(ks_df.columns),
        ks_df.where("series_id = 2"),
    )


def test_monitor_records_history_and_can_fail_on_alert(workspace_with):
    prices = pd.concat(
        [
            made_up.price_days(1, 200, 60),
            made_up.price_days(2, 70, 0),
            made_up.price_days(3, 5, 0),
        ]
    )
    workspace = workspace_with(price_days=prices, event_timeline=[])
    lenient_settings, strict_settings = (
        DEFAULT_SETTINGS.changed({"monitoring": {"alert_share": share}})
        for share in (1.0, 0.01)
    )
    assert monitoring.monitor(workspace, lenient_settings, fail_on_alert=True).select(
        "series_id", "alert"
    ).collect() == [(1, False)]
    with pytest.raises(monitoring.DriftAlert):
        monitoring.monitor(workspace, strict_settings, fail_on_alert=True)
    assert monitoring.get_drift_log(workspace).read().count() == 2
    first_run, second_run = (
        monitoring.get_drift_log(workspace).read().orderBy("checked_at").collect()
    )
    assert first_run.run_id < second_run.run_id
    assert monitoring.read_drift_history(workspace).select(
        "run_id", "alert"
    ).collect() == [(second_run.run_id, True)]
    assert (
        "features drifted"
        in workspace.table("drift/alerts.json").read().first().reasons[0]
    )
    assert dict(workspace.table("drift/too_short.json").read().collect()) == {
        2: 7,
        3: 0,
    }


def test_latency_quantiles_are_within_rank_error_bound(spark, workspace_with):
    latencies = np.random.default_rng(0).lognormal(-4, 1, 30_000)
    entries = [(1, value) for value in latencies] + [
        (2, -0.5),
        (2, np.nan),
        (3, np.inf),
        (3, None),
    ]
    log = [
        {"log_id": n, "series_id": series_id, "latency_seconds": value}
        for n, (series_id, value) in enumerate(entries)
    ]
    high_traffic, low_traffic = sorted(
        queries.latency_quantiles_approx(
            spark, workspace_with(serving_log=log + log[:1] * 9000).data_dir
        ).collect()
    )
    assert (
        low_traffic == (2, 1, -0.5, -0.5, -0.5) and high_traffic.n_predictions == 30_000
    )
    assert [(latencies <= value).mean() for value in high_traffic[2:]] == pytest.approx(
        [0.5, 0.95, 0.99], abs=0.0005
    )


def test_compare_windows_does_not_explode_rows(spark):
    rows = pd.concat(
        [made_up.feature_rows(1, 150, 70), made_up.feature_rows(2, 300, 20)]
    )
    windows_df = drift.build_drift_windows(made_up.table(spark, "feature_rows", rows))
    feature_exprs = {
        "plain": "x[0]",
        "tied": "rint(2 * x[0])",
        "flag": "sign(x[1])",
        "few": "sign(x[1]) + sign(x[2])",
        "constant": "1D",
        "absent": "double(NULL)",
        "gappy": "IF(x[1] > 0, x[0], NULL)",
    }
    result_df = drift.compare_windows(windows_df, feature_exprs)
    assert "Generate" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        result_df,
        drift.compare_windows(
            windows_df,
            feature_exprs,
            replace(DEFAULT_SETTINGS.monitoring, method="auto"),
        ),
    )
