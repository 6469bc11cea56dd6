from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from morrowcast.columns import FEATURES, MODELS
from morrowcast.operators.fitting import Fitter, get_full_history_ranges
from morrowcast.operators.splits import build_timelines
from morrowcast.plans.explanation import explain
from morrowcast.queries import explanation
from tests import brute_force, made_up
from tests.compare import assert_rows_equal

INPUT_FEATURES = ["lag_ret_1", "event_flag_binary", "macd", "mom_21"]
STORED_CANDIDATES = ["logistic", "forest", "boosted"]


@pytest.fixture(scope="module")
def stored(spark, workspace_with):
    """Return a data directory with one small model per stored candidate, and (model, train, test) per series."""
    rows = pd.concat(
        [made_up.feature_rows(series_id, 130, 60) for series_id in range(4)]
    )
    features_df = made_up.table(spark, "feature_rows", rows).where("series_id < 3")
    tree_config = {"params": {"trees": 4, "depth": 4, "leaf_size": 8}}
    fitter = Fitter(
        made_up.SMALL_MODEL_SETTINGS.changed(
            {"models": {"forest": tree_config, "boosted": tree_config}}
        ),
        INPUT_FEATURES,
    )
    fits_df = get_full_history_ranges(build_timelines(features_df)).withColumn(
        "candidate", lit(STORED_CANDIDATES)[col("series_id")]
    )
    models = [
        made_up.make_model_version(model["series_id"], 1, None, model["candidate"])
        | model
        | {"nodes": model["nodes"][::-1]}
        for model in fitter.models(features_df, fits_df)
        .orderBy("series_id")
        .toArrow()
        .to_pylist()
    ]
    data_dir = workspace_with(
        feature_rows=pd.concat([rows, rows.iloc[::9]]), model_versions=models
    ).data_dir
    return data_dir, [
        (model, *np.split(rows[rows.series_id == n].to_records(index=False), [130]))
        for n, model in enumerate(models)
    ]


def assert_exact_tree_shap(shap_rows, model, feature_row):
    """Assert that ``shap_rows`` match the model's exact Shapley values for ``feature_row``, a single-row DataFrame."""
    z = brute_force.apply_preprocessing(model["inputs"], feature_row).iloc[0]
    expected = dict.fromkeys(z.index, 0.0)
    trees = (
        pd.Series(model["nodes"])
        .groupby([node["tree_no"] for node in model["nodes"]])
        .apply(list)
    )
    for nodes in trees:
        tree, split_features = model | {"nodes": nodes}, list(
            {node["feature"] for node in nodes} - {None}
        )
        for name, value in brute_force.exact_shapley_values(
            split_features,
            lambda coalition: brute_force.expected_margin(
                tree, {n: z[n] for n in coalition}
            ),
        ).items():
            expected[name] += value / (
                len(trees) if model["candidate"] == "forest" else 1
            )
    assert dict(zip(shap_rows.feature, shap_rows.shap)) == pytest.approx(
        expected, abs=1e-12
    )
    assert shap_rows.base_value.to_numpy() == pytest.approx(
        brute_force.expected_margin(model, {}), abs=1e-12
    )


def test_tree_shap_matches_exact_shapley_values(spark, stored, data_dir):
    for directory in (stored[0], data_dir):
        rows = pd.read_parquet(f"{directory}/feature_rows.parquet")
        versions = sorted(
            pq.read_table(f"{directory}/model_versions.parquet").to_pylist(),
            key=lambda version: version["version_no"],
        )
        latest_versions = {
            (version["series_id"], version["candidate"]): version
            for version in versions
        }
        result = explanation.shap_tree(spark, directory).toPandas()
        assert set(zip(result.candidate, result.unit)) == {
            ("forest", "probability"),
            ("boosted", "log-odds"),
        }
        for key, shap_rows in result.groupby(["series_id", "candidate"]):
            for day in (shap_rows.trade_date.min(), shap_rows.trade_date.max()):
                row = rows[(rows.series_id == key[0]) & (rows.trade_date == day)].head(
                    1
                )
                assert_exact_tree_shap(
                    shap_rows[shap_rows.trade_date == day], latest_versions[key], row
                )


def test_sampled_shap_is_additive_and_approximates_exact_values(spark, stored):
    data_dir, series = stored
    result = explanation.shap_sampled(spark, data_dir).toPandas()
    daily = result.groupby(["series_id", "trade_date"]).agg(
        {"shap": "sum", "base_value": "first", "proba": "first"}
    )
    assert len(daily) == 180 and (
        daily.shap + daily.base_value
    ).to_numpy() == pytest.approx(daily.proba.to_numpy(), abs=1e-12)
    for model, train, test in series:
        train, total_error, total_magnitude = pd.DataFrame(train), 0.0, 0.0
        for test_row in test[:4]:
            exact = brute_force.exact_shapley_values(
                INPUT_FEATURES,
                lambda coalition: brute_force.proba(
                    model, train.assign(**{n: test_row[n] for n in coalition})
                ).mean(),
            )
            actual = result[
                (result.series_id == model["series_id"])
                & (result.trade_date == test_row["trade_date"])
            ]
            total_error += sum(
                abs(row.shap - exact[row.feature]) for row in actual.itertuples()
            )
            total_magnitude += sum(map(abs, exact.values()))
            assert actual.base_value.to_numpy() == pytest.approx(
                brute_force.proba(model, train).mean(), abs=0.01
            )
        assert total_error < 0.2 * total_magnitude
    assert_rows_equal(explanation.shap_sampled(spark, data_dir), result, 0, 0)


def test_permutation_importance_matches_reference_auc_drop(spark, stored):
    data_dir, series = stored
    result = explanation.permutation_importance(spark, data_dir).toPandas()
    assert len(result) == 3 * len(FEATURES)
    assert not result[~result.feature.isin(INPUT_FEATURES)][
        ["importance_mean", "importance_std", "stands_out"]
    ].any(axis=None)
    rng = np.random.default_rng(0)
    for model, _, test in series:
        test, actual = pd.DataFrame(test), result[
            result.series_id == model["series_id"]
        ].set_index("feature")
        base_auc = brute_force.auc(test.label, brute_force.proba(model, test).round(9))
        permuted = (test.assign(mom_21=rng.permutation(test.mom_21)) for _ in range(60))
        auc_drop = base_auc - np.mean(
            [
                brute_force.auc(test.label, brute_force.proba(model, rows))
                for rows in permuted
            ]
        )
        assert actual.base_auc.to_numpy() == pytest.approx(base_auc)
        assert (
            actual.importance_mean["mom_21"] == pytest.approx(auc_drop, abs=0.08)
            and actual.stands_out["mom_21"]
        )
    assert_rows_equal(explanation.permutation_importance(spark, data_dir), result, 0, 0)


def test_explains_every_model_type_out_of_sample(workspace_with):
    rows = pd.concat(
        [
            made_up.feature_rows(1, 400, 40, signal=3),
            made_up.feature_rows(2, 50, 0),
            made_up.feature_rows(3, 0, 50),
        ]
    )
    workspace = workspace_with(
        feature_rows=made_up.with_duplicate_and_invalid_rows(rows)
    )
    settings = made_up.SMALL_MODEL_SETTINGS.changed(
        {
            "explanation": {"models": MODELS},
            "models": {"network": {"params": {"rate": 0.2}}},
        }
    )
    summary = explain(workspace, workspace.source("feature_rows"), settings).toPandas()

    assert set(zip(summary.series_id, summary.n_days)) == {(1, 40)} and len(
        summary
    ) == len(MODELS) * len(FEATURES)
    assert set(
        summary.loc[summary.groupby("candidate").mean_abs_shap.idxmax()].feature
    ) == {"mom_21"}
    selected_features = {
        model_input["feature"]
        for model_input in brute_force.preparation(rows.head(400))
    }
    assert (
        set(summary.feature[summary.is_kept]) == selected_features
        and summary.unit.notna().all()
    )
    assert not summary[~summary.is_kept][
        ["importance_mean", "importance_std", "mean_abs_shap"]
    ].any(axis=None)
    assert {
        row.n_train for row in workspace.table("explain/models").read().collect()
    } == {400}

    daily = (
        workspace.table("explain/daily_shapley")
        .read()
        .groupBy("candidate", "trade_date")
    )
    additivity_errors = daily.agg(
        expr("abs(sum(shap) + first(base_value) - first(output)) AS miss")
    ).toPandas()
    assert len(additivity_errors) == 200 and additivity_errors.miss.max() < 1e-10
    latest = (
        workspace.table("explain/latest_day")
        .read()
        .where("candidate = 'forest'")
        .orderBy("latest_rank")
        .toPandas()
    )
    assert latest.latest_shap.abs().round(9).is_monotonic_decreasing and set(
        latest.latest_date
    ) == {made_up.days(0, 40)[-1]}
