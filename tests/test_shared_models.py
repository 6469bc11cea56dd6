from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from morrowcast.columns import FEATURES
from morrowcast.learners import sample as samples
from morrowcast.learners.ensembles import EnsembleSpec
from morrowcast.learners.model import Model
from morrowcast.learners.sample import Block
from morrowcast.operators import mllib
from morrowcast.operators.market import build_price_history
from morrowcast.operators.search import (
    plan_trials,
    rank_trials,
    run_trials,
    sample_search_space,
)
from morrowcast.operators.splits import refit_windows, single_holdout
from morrowcast.settings import DEFAULT_SETTINGS
from tests import brute_force, made_up
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def rows():
    return pd.concat(
        [
            made_up.feature_rows(series_id, 150 + 60 * series_id, 70)
            for series_id in range(5)
        ]
    )


@pytest.fixture(scope="module")
def workspace(workspace_with, rows):
    return workspace_with(feature_rows=made_up.with_duplicate_and_invalid_rows(rows))


def get_tree_nodes(model: Model) -> pd.DataFrame:
    return pd.DataFrame(model.record(FEATURES)["nodes"][0].as_py())


def fit_without_spark(sample, rows, candidate, params) -> Model:
    train = brute_force.walk_forward_windows(rows)[0][0].sort_values("trade_date")
    days = np.array(train.trade_date, "datetime64[D]").astype(int)
    z = train[list(FEATURES)].to_numpy()
    block = Block(days, train.label.to_numpy(), sample.preparation.apply(z))
    return Model(
        candidate,
        sample.preparation,
        *EnsembleSpec.of(candidate, sample, [params], 42).grown_on(block),
    )


def test_replica_chunks_are_bounded_and_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(samples, "RUN_ROWS", 10)
    keys = np.array(sorted(range(-40, 35), key=lambda key: key % 3))
    block = Block(keys, keys, keys[:, None], key=keys)
    for batch_size in (1, 7, 25, 75):
        replicas = samples.split_by_replica(
            (block[start : start + batch_size] for start in range(0, 75, batch_size)), 3
        )
        actual = [
            [(chunk.number, chunk.key.tolist()) for chunk in chunks]
            for chunks in replicas
        ]
        replica_keys = keys.reshape(3, 25).tolist()
        assert actual == [
            [(r + 3 * n, replica_keys[r][10 * n : 10 * n + 10]) for n in range(3)]
            for r in range(3)
        ]


def test_search_space_sampling_respects_parameter_type_and_scale():
    space = {
        "whole": {"low": 2, "high": 4},
        "real": {"low": 0.5, "high": 1.0},
        "log": {"low": 1e-4, "high": 1.0, "log": True},
        "pick": ["a", "b"],
    }
    points = pd.DataFrame(sample_search_space(space, 2000, 1))
    assert set(points.whole) == {2, 3, 4} and set(points.pick) == {"a", "b"}
    assert points.real.between(0.5, 1).all() and np.log10(
        points.log
    ).median() == pytest.approx(-2, abs=0.15)
    assert sample_search_space(space, 3, 1) == sample_search_space(space, 9, 1)[:3]


def test_median_pruning_matches_reference_loop(spark):
    settings = DEFAULT_SETTINGS.changed(
        {"tuning": {"trials": 24, "startup_trials": 6, "wave_trials": 9}}
    )
    trials = plan_trials(["boosted"], settings)
    assert [trial.wave_no for trial in trials] == [0] * 6 + [1] * 9 + [2] * 9
    expected = []
    for key in range(2):
        completed = []
        for trial in trials:
            scores = [
                (key * 31 + trial.trial_no * 17 + 5) * (fold + 3) % 64 / 64
                for fold in range(5)
            ]
            means = []
            for fold in range(5):
                means.append(np.mean(scores[: fold + 1]))
                prior_means = [
                    trial_means[fold]
                    for wave, trial_means in completed
                    if wave < trial.wave_no
                ]
                threshold = (
                    np.median(prior_means) if fold and len(prior_means) >= 6 else None
                )
                expected.append(
                    (
                        key,
                        trial.trial_no,
                        fold,
                        means[-1],
                        threshold,
                        bool(threshold and threshold > means[-1]),
                    )
                )
                if expected[-1][-1]:
                    break
            else:
                completed.append((trial.wave_no, means))

    def with_fake_scores(pending_df):
        return pending_df.selectExpr(
            "*", "(id * 31 + trial_no * 17 + 5) * (fold_no + 3) % 64 / 64 AS score"
        )

    log_df = run_trials(spark.range(2), ["id"], trials, with_fake_scores, settings)
    columns = ["id", "trial_no", "fold_no", "running_mean", "bar", "pruned"]
    assert_rows_equal(log_df.select(columns), pd.DataFrame(expected, columns=columns))
    ranked = rank_trials(log_df, ["id"]).toPandas()
    assert set(ranked.state) == {"complete", "pruned"} and set(
        ranked.state[ranked.rank_no == 1]
    ) == {"complete"}


def test_walk_forward_supports_mllib_pipelines(spark, rows):
    train, _ = brute_force.walk_forward_windows(rows)[0]
    test = rows[rows.trade_date >= made_up.TEST_START]
    estimator = LogisticRegression(
        regParam=1 / len(train), standardization=False, tol=1e-12
    )
    actual = mllib.walk_forward(
        made_up.table(spark, "feature_rows", rows),
        Pipeline(stages=[mllib.InputPreparer(), estimator]),
        single_holdout(),
    )
    expected = test.assign(
        window_no=0, proba=brute_force.proba(brute_force.fit_logistic(train), test)
    )
    assert_rows_equal(actual, expected[actual.columns], atol=1e-5)


def test_feature_builder_runs_as_mllib_pipeline_stage(spark):
    history_df = build_price_history(
        made_up.table(spark, "price_days", made_up.price_days(1, 70, 0))
    )
    features_df = (
        Pipeline(stages=[mllib.FeatureBuilder()]).fit(history_df).transform(history_df)
    )
    assert features_df.dropna(subset=list(FEATURES)).count() == 7
