"""Tests that batched boosting shares rounds across series and yields the same models as fitting each separately."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from morrowcast.learners import ensembles
from morrowcast.learners.growth import TreeBuilder
from morrowcast.learners.sample import Block, LocalSample
from morrowcast.operators import groups
from morrowcast.operators.fitting import Fitter
from morrowcast.operators.splits import refit_windows, build_timelines
from morrowcast.settings import DEFAULT_SETTINGS
from tests import made_up


def sample(n_rows, n_features):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, n_features))
    return LocalSample(
        Block(
            np.arange(n_rows), (x[:, 0] + rng.normal(size=n_rows) > 0).astype(float), x
        )
    )


def settings(*overrides):
    return [
        DEFAULT_SETTINGS.models.boosted.params
        | {"trees": 30, "row_share": 0.7, "l2": 0.5}
        | override
        for override in overrides
    ]


@pytest.fixture
def rounds(monkeypatch):
    """Spy on ``TreeBuilder.result``, recording one entry for each batch of trees built."""
    calls, original_result = [], TreeBuilder.result
    monkeypatch.setattr(
        TreeBuilder,
        "result",
        lambda builder: calls.append(1) or original_result(builder),
    )
    return calls


def test_batched_fit_shares_rounds_across_shapes_and_matches_individual_fits(rounds):
    param_sets = settings(
        {},
        {"trees": 12, "column_share": 0.5, "leaf_size": 5},
        {"trees": 7},
        {"leaf_size": 90},
    )
    fit_requests = [
        (sample(*shape), param_sets)
        for shape in [(300, 7), (1, 3), (57, 2), (120, 7), (200, 4)]
    ]
    batch_results = ensembles.fit_boosted_batch(fit_requests, 42)
    assert len(rounds) == 30
    for (data, _), models in zip(fit_requests, batch_results, strict=True):
        for params, batched_model in zip(param_sets, models, strict=True):
            (individual_model,) = ensembles.fit_boosted(data, [params], 42)
            np.testing.assert_array_equal(
                batched_model.margin(data.block.x),
                individual_model.margin(data.block.x),
            )


@pytest.mark.parametrize("n_rows", [1, 12, 42])
def test_skips_split_search_when_too_few_rows_to_split(rounds, monkeypatch, n_rows):
    (fast_path_model,) = ensembles.fit_boosted(sample(n_rows, 1), settings({}), 42)
    assert not rounds
    monkeypatch.setattr(ensembles._BoostingState, "without_splits", lambda _: None)
    (full_search_model,) = ensembles.fit_boosted(sample(n_rows, 1), settings({}), 42)
    np.testing.assert_equal(vars(fast_path_model.trees), vars(full_search_model.trees))


def test_cogroups_are_processed_in_bounded_batches(spark):
    values_df = spark.range(4000).selectExpr("id % 400 AS series_id", "id AS value")

    def compute_totals(batch):
        return (
            [{"total": sum(group["value"].to_pylist()), "company": len(batch)}]
            for _, group in batch
        )

    keys_df = spark.range(401).toDF("series_id")
    added_schema = "total long, company int"
    results = groups.apply_per_cogroup_batch(
        keys_df, values_df, ["series_id"], compute_totals, added_schema, load_rows=12
    ).collect()
    assert sorted(row[:2] for row in results) == [
        *((key, 10 * key + 18_000) for key in range(400)),
        (400, 0),
    ]
    assert max(row.company for row in results) == 2


def test_forecasts_are_independent_of_other_series_in_batch(spark):
    features = pd.concat(
        [
            made_up.feature_rows(series_id, 30 + 10 * series_id, 70)
            for series_id in range(20)
        ]
    )
    features = made_up.table(spark, "feature_rows", features)
    fits_df = (
        refit_windows()
        .table(build_timelines(features))
        .withColumn("candidate", lit("boosted"))
    )
    unbatched_fitter = Fitter(
        made_up.SMALL_MODEL_SETTINGS,
        learners={"boosted": lambda *args: ensembles.fit_boosted(*args)},
    )
    batched_fitter = Fitter(made_up.SMALL_MODEL_SETTINGS, load_rows=1000)
    actual, expected = (
        sorted(fitter.predictions(features, fits_df).collect())
        for fitter in (batched_fitter, unbatched_fitter)
    )
    assert len(actual) == 20 * 70 and actual == expected
