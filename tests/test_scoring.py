"""Tests for scoring stored models in the JVM and logging their forecasts."""

from __future__ import annotations

import random
from datetime import datetime, time

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from morrowcast.columns import FEATURES
from morrowcast.learners.model import deserialize_models
from morrowcast.operators.groups import pack_features
from morrowcast.operators.market import build_price_history
from morrowcast.operators.scoring import score
from morrowcast.plans import track_record
from morrowcast.sources.store import Table
from tests import made_up
from tests.compare import assert_rows_equal, uses_python_workers


def test_jvm_scores_match_numpy_regardless_of_node_numbering(spark, data_dir):
    stored_models = pq.read_table(f"{data_dir}/model_versions.parquet")
    rows = made_up.feature_rows(1, 12, 0)
    sample_features = pd.read_parquet(f"{data_dir}/feature_rows.parquet")[
        list(FEATURES)
    ]
    rows[list(FEATURES)] = (
        sample_features[np.isfinite(sample_features).all(axis=1)]
        .sample(12, random_state=0)
        .to_numpy()
    )
    expected = pd.concat(
        rows[["trade_date"]].assign(
            model_id=model_id, proba_up=model.proba(rows[list(FEATURES)].to_numpy())
        )
        for model_id, model in zip(
            stored_models["model_id"].to_pylist(),
            deserialize_models(stored_models, FEATURES),
            strict=True,
        )
    )
    versions = stored_models.to_pylist()
    for version in versions:
        random.Random(0).shuffle(version["nodes"])
        for node in version["nodes"]:
            node |= {
                name: node[name] and 7 * (500 - node[name]) + 1
                for name in ("node_no", "left_no", "right_no")
            }
            node["tree_no"] = 5 - 3 * node["tree_no"]
    model_id = explode(lit(stored_models["model_id"].to_pylist()))
    input_df = pack_features(
        made_up.table(spark, "feature_rows", rows), FEATURES
    ).withColumn("model_id", model_id)
    scored_df = score(
        input_df, made_up.table(spark, "model_versions", versions), ["model_id"]
    )
    assert_rows_equal(scored_df.select(*expected), expected, 1e-12, 0)
    assert not uses_python_workers(scored_df)


def test_track_record_appends_and_backfills_labels_without_revising_forecasts(
    spark, tmp_path
):
    prices = made_up.price_days(1, 70, 0)
    days = list(prices.trade_date)
    events_df = made_up.table(spark, "event_timeline", [])

    def make_version(version_no, day_index, time_of_day, **overrides):
        fields = {
            "registered_at": datetime.combine(days[day_index], time_of_day),
            "intercept": version_no / 10,
        }
        return made_up.make_model_version(
            1, version_no, "champion", "majority", **fields | overrides
        )

    def run_tracking(n_days, versions):
        history_df = build_price_history(
            made_up.table(spark, "price_days", prices[:n_days])
        )
        registry_df = made_up.table(spark, "model_versions", versions)
        (summary,) = track_record.track(
            history_df, events_df, registry_df, str(tmp_path)
        ).collect()
        log_df = Table(spark, f"{tmp_path}/log").read().orderBy("trade_date")
        return summary, [
            (days.index(row.trade_date), row.version_no, row.proba, row.label)
            for row in log_df.collect()
        ]

    labels = [int(price_return > 0) for price_return in prices.price_return[1:]]
    initial_versions = [
        make_version(2, 64, time.max),
        make_version(3, 66, time.min),
        make_version(1, 66, time.max),
    ]
    initial_versions.append(make_version(4, 0, time.min, model_alias=None))
    assert run_tracking(67, initial_versions)[1] == [
        (64, 2, 0.2, labels[64]),
        (65, 2, 0.2, labels[65]),
        (66, 3, 0.3, None),
    ]

    backdated_versions = [*initial_versions, make_version(9, 64, time.min)]
    summary, log = run_tracking(69, backdated_versions)
    assert log[:3] == [
        (64, 2, 0.2, labels[64]),
        (65, 2, 0.2, labels[65]),
        (66, 3, 0.3, labels[66]),
    ]
    assert log[3:] == [(67, 9, 0.9, labels[67]), (68, 9, 0.9, None)]
    assert summary[:7] == (
        1,
        "champion",
        4,
        1,
        3,
        np.mean(labels[64:68]),
        pytest.approx(0.4),
    )
    assert run_tracking(69, backdated_versions) == (summary, log)
