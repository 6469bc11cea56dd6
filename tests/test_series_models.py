from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit

from morrowcast.columns import FEATURES, MODELS
from morrowcast.learners.model import BaselineEstimator
from morrowcast.operators.fitting import Fitter
from morrowcast.operators.groups import pack_features, per_pair, placed
from morrowcast.operators.scoring import score
from morrowcast.operators.splits import refit_windows, single_holdout, build_timelines
from tests import brute_force, made_up
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module", params=["stored", "made up"])
def panel(request, data_dir, workspace_with):
    """Return a data directory and its valid rows by series.

    Some synthetic series are tiny, have only development or only test rows, or contain a single class.
    """
    if request.param == "made up":
        sizes = [(200, 70), (9, 5), (50, 0), (0, 30), (1, 1)]
        series_frames = [
            made_up.feature_rows(series_id, *size)
            for series_id, size in enumerate(sizes)
        ]
        rows = pd.concat(
            [*series_frames, made_up.feature_rows(9, 60, 10).assign(label=1.0)]
        )
        data_dir = workspace_with(
            feature_rows=made_up.with_duplicate_and_invalid_rows(rows)
        ).data_dir
    return data_dir, dict(
        list(
            brute_force.filter_valid_rows(
                pd.read_parquet(f"{data_dir}/feature_rows.parquet")
            ).groupby("series_id")
        )
    )


def assert_query_result(query, spark, data_dir, expected, **tolerance):
    actual = query(spark, data_dir)
    expected = pd.DataFrame(expected, columns=actual.columns)
    assert len(expected)
    assert_rows_equal(actual, expected, **tolerance)


def test_saved_models_reproduce_fit_time_probabilities(spark, workspace_with):
    features_df = made_up.table(spark, "feature_rows", made_up.feature_rows(1, 200, 40))
    fits_df = (
        single_holdout()
        .table(build_timelines(features_df))
        .withColumn("candidate", explode(lit(list(MODELS))))
    )
    fitter = Fitter(made_up.SMALL_MODEL_SETTINGS)
    keys = ["series_id", "candidate"]
    saved_models_df = (
        workspace_with().table("models").replace(fitter.models(features_df, fits_df))
    )
    input_df = pack_features(
        features_df.where("trade_date >= '2024-01-01'"), FEATURES
    ).join(fits_df.select(*keys), "series_id")
    scored_df = score(input_df, saved_models_df, keys).selectExpr(
        *keys, "trade_date", "proba_up AS proba"
    )
    assert_rows_equal(
        scored_df,
        Fitter(made_up.SMALL_MODEL_SETTINGS, lanes=3)
        .predictions(features_df, fits_df)
        .select(*keys, "trade_date", "proba"),
        1e-12,
        0,
    )


def test_custom_learner_receives_only_training_rows(spark):
    features_df = made_up.table(
        spark, "feature_rows", made_up.feature_rows(1, 180, 130)
    )
    fitter = Fitter(
        learners={
            "counter": lambda sample, param_sets, seed: [
                BaselineEstimator(sample.n_rows)
            ]
        },
        features=["mom_21"],
    )
    fits_df = (
        refit_windows()
        .table(build_timelines(features_df))
        .withColumn("candidate", lit("counter"))
    )
    assert sorted(
        fitter.models(features_df, fits_df).select("window_no", "intercept").collect()
    ) == [(0, 174), (1, 237), (2, 300)]


def test_cogroup_does_not_reshuffle_prepartitioned_rows(spark):
    values_df = spark.range(1000).selectExpr("id % 10 AS series_id", "id AS value")
    keys_df = spark.range(5, 12).toDF("series_id")

    def sum_values(_, group):
        yield {"total": sum(group["value"].to_pylist())}

    with placed(values_df, ["series_id"], 3) as partitioned_df:
        totals_df = per_pair(
            keys_df,
            partitioned_df,
            ["series_id"],
            sum_values,
            "total bigint",
            tasks_per_core=3,
            is_placed=True,
        )
        plan_above_cache, _ = (
            totals_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryRelation")
        )
        assert plan_above_cache.count("Exchange") == 1
        assert dict(totals_df.collect()) == {
            n: sum(range(n, 1000, 10)) if n < 10 else 0 for n in range(5, 12)
        }
    assert not partitioned_df.storageLevel.useDisk
