from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies
from morrowcast.operators.splits import refit_windows, tuning_folds
from morrowcast.queries.validation import stratified_baseline
from morrowcast.settings import ValidationConfig
from tests import made_up
from tests.compare import assert_rows_equal


def ranges(spark, splits, *sizes):
    """Return the train/test row ranges for each series, given its size as (development rows, total rows)."""
    values = ", ".join(
        f"({series_id}, {n_development}, {n_rows})"
        for series_id, (n_development, n_rows) in enumerate(sizes)
    )
    split_rows = splits.table(
        spark.sql(f"VALUES {values} AS lines(series_id, n_development, n_rows)")
    ).collect()
    return [
        [tuple(row[2:]) for row in split_rows if row.series_id == series_id]
        for series_id in range(len(sizes))
    ]


def test_splits_match_expected_ranges(spark):
    folds = tuning_folds(ValidationConfig(tuning_folds=2, purge=1, embargo=2))
    assert ranges(spark, folds, (17, 30), (2, 30), (9, 9)) == [
        [(0, 4, 7, 12), (0, 9, 12, 17)],
        [],
        [],
    ]
    windows = refit_windows(ValidationConfig(test_window=4, purge=1, embargo=0))
    assert ranges(spark, windows, (10, 20), (1, 20), (20, 20)) == [
        [(0, 9, 10, 14), (0, 13, 14, 18), (0, 17, 18, 20)],
        [],
        [],
    ]
    rolling = refit_windows(
        ValidationConfig(
            test_window=5, purge=1, embargo=0, train_mode="rolling", rolling_rows=4
        )
    )
    assert ranges(spark, rolling, (10, 20)) == [[(5, 9, 10, 15), (10, 14, 15, 20)]]


def test_tuning_folds_respect_fold_rows_and_min_train_rows(spark):
    config = {"tuning_folds": 2, "fold_rows": 5, "purge": 1, "embargo": 2}
    assert ranges(spark, tuning_folds(ValidationConfig(**config)), (20, 20)) == [
        [(0, 7, 10, 15), (0, 12, 15, 20)]
    ]
    assert ranges(
        spark,
        tuning_folds(ValidationConfig(**config, min_train_rows=8)),
        (20, 20),
        (4, 4),
    ) == [[], []]


@settings(max_examples=20, deadline=None, database=None)
@given(
    *(
        strategies.integers(low, high)
        for low, high in [(0, 300), (0, 200), (1, 70), (0, 4), (0, 9)]
    )
)
def test_windows_cover_test_period_and_respect_purge_and_embargo(
    spark, n_development, n_test, window_size, purge, embargo
):
    splits = refit_windows(
        ValidationConfig(test_window=window_size, purge=purge, embargo=embargo)
    )
    (windows,) = ranges(spark, splits, (n_development, n_development + n_test))
    test_indices = [
        index for _, _, start, end in windows for index in range(start, end)
    ]
    assert test_indices == (
        list(range(n_development, n_development + n_test))
        if n_development > purge + embargo
        else []
    )
    assert all(
        0 == train_start < train_end == start - purge - embargo
        for train_start, train_end, start, _ in windows
    )


def test_stratified_baseline_matches_class_prior_regardless_of_row_order(
    spark, workspace_with
):
    rows = pd.concat(
        [made_up.feature_rows(series_id, 40, 300) for series_id in range(8)]
    )
    rows["label"] = (
        np.random.default_rng(0).random(len(rows)) < (rows.series_id + 1) / 9
    ).astype(float)
    predictions = stratified_baseline(
        spark, workspace_with(feature_rows=rows).data_dir
    ).toPandas()
    assert_rows_equal(
        stratified_baseline(
            spark,
            workspace_with(
                feature_rows=made_up.with_duplicate_and_invalid_rows(rows)
            ).data_dir,
        ),
        predictions,
        0,
        0,
    )
    assert len(predictions) == 2400 and set(predictions.proba) == {0, 1}
    deviation = (
        (predictions.proba - predictions.train_share)
        .groupby(predictions.series_id)
        .sum()
    )
    assert deviation.abs().max() < 2 * np.sqrt(300) and abs(
        deviation.sum()
    ) < 2 * np.sqrt(2400)
