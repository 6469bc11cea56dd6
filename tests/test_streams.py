"""Tests for streaming jobs: recovery from mid-batch failures, state expiry and changes made while a query runs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from morrowcast.columns import FEATURES
from morrowcast.operators.features import STATE_COLUMNS, WARM_UP_ROWS
from morrowcast.queries.sql import get_query_sql
from morrowcast.sources.store import Table
from morrowcast.streaming import drift, market, serving, state
from morrowcast.streaming.inbox import read_inbox
from tests import made_up
from tests.compare import assert_rows_equal, run_sql

REQUEST_BODY = {"features": dict.fromkeys(FEATURES, 0.5)}


def quotes():
    rng = np.random.default_rng(0)
    days = made_up.days(0, 60)
    return [
        {
            "quote_id": n,
            "symbol": rng.choice(["A", "a", None]),
            "trade_date": days[max(n // 5 - rng.integers(3), 0)],
            "quote_value": rng.choice([np.nan, 0.0, *rng.uniform(50, 60, 8)]),
            "received_at": datetime(2024, 6, 1, n // 60, n % 60),
        }
        for n in range(300)
    ]


def prices():
    """Return price rows for two series, to be split into two equal batches.

    At the split, only the second series has finished its warm-up. Missing values and late rows span both batches.
    """
    series_1 = made_up.price_days(1, 120, 0)
    series_2 = made_up.price_days(2, 120, 0)
    series_2.loc[95:105, "fear_index"] = np.nan
    rows = pd.concat(
        [
            series_1[:20],
            series_2[:100],
            series_2[90:101].assign(price=50.0),
            series_1[20:],
            series_2[101:],
        ]
    )
    return rows.assign(row_id=range(len(rows))).head(240).to_dict("records")


def requests():
    return [
        made_up.make_request(n % 7, REQUEST_BODY if n % 7 else None, day=1 + n % 7)
        for n in range(12)
    ]


def feature_rows():
    return made_up.with_duplicate_and_invalid_rows(
        made_up.feature_rows(1, 840, 60)
    ).to_dict("records")


def served():
    return [
        {
            "log_id": n % 9,
            "series_id": 1,
            "served_at": datetime(2025, 1, 9 - n % 9),
            "direction": ["up", None][n % 9 % 2],
        }
        for n in range(14)
    ]


CASES = {
    "stream_quote_upsert": (
        "feed_quotes",
        quotes,
        market.upsert_quotes,
        "stream/latest_quotes",
    ),
    "stream_append_days": ("feed_quotes", quotes, market.append_days, "stream/days"),
    "stream_features": (
        "price_days",
        prices,
        market.append_features,
        "stream/features",
    ),
    "stream_score": (
        "score_requests",
        requests,
        serving.answer_requests,
        "stream/responses",
    ),
    "stream_drift": (
        "feature_rows",
        feature_rows,
        drift.watch_drift,
        "stream/drift_verdicts",
    ),
    "stream_serving_counts": (
        "serving_log",
        served,
        serving.count_traffic,
        "stream/traffic",
    ),
}


def write_to_inbox(workspace, table_name, rows):
    made_up.table(workspace.spark, table_name, rows).coalesce(1).write.mode(
        "append"
    ).parquet(workspace.path("inbox"))


def run_available_now(workspace, table_name, job):
    stream_df = read_inbox(workspace.spark, workspace.path("inbox"), table_name)
    job(workspace, stream_df).trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize("name", CASES)
def test_batch_is_written_exactly_once_when_job_crashes_after_commit(
    workspace_with, monkeypatch, name
):
    input_table, make_rows, job, output_table = CASES[name]
    rows = make_rows()
    versions = [
        made_up.make_model_version(1, n, "champion", "majority", intercept=n / 8)
        for n in (3, 5)
    ]
    workspace = workspace_with(
        event_timeline=[], model_versions=versions, **{input_table: rows}
    )
    original_commit = Table._commit

    def commit_and_crash(self, *args):
        original_commit(self, *args)
        if self.path.endswith(output_table):
            raise InterruptedError("stopped by the test")

    write_to_inbox(workspace, input_table, rows[: len(rows) // 2])
    run_available_now(workspace, input_table, job)
    write_to_inbox(workspace, input_table, rows[len(rows) // 2 :])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", commit_and_crash)
        run_available_now(workspace, input_table, job)
    run_available_now(workspace, input_table, job)

    expected = run_sql(workspace.data_dir, get_query_sql(name))
    assert expected.num_rows > 0
    assert_rows_equal(
        workspace.table(output_table).read().select(expected.column_names), expected
    )


def read_state_store(workspace, checkpoint_name):
    return (
        workspace.spark.read.format("statestore")
        .load(workspace.path(f"checkpoints/{checkpoint_name}"))
        .collect()
    )


def with_short_ttl(job):
    """Return the job with an idle timeout so short that any key absent from one batch times out by the next."""
    return partial(job, idle=timedelta(milliseconds=50))


def test_idle_series_state_shrinks_to_one_day_and_resumes_with_correct_features(
    workspace_with,
):
    idle_series = made_up.price_days(1, 200, 0)
    active_series = made_up.price_days(2, 70, 0)
    idle_series.loc[75:85, "fear_index"] = np.nan
    late_rows = idle_series[70:80].assign(price=50.0)
    batches = [
        idle_series[:80],
        active_series[:66],
        pd.concat([late_rows, idle_series[80:90]]),
        active_series[66:],
        idle_series[90:160],
        idle_series[160:],
    ]
    rows = pd.concat(batches).assign(row_id=lambda pdf: range(len(pdf)))
    workspace = workspace_with(price_days=rows, event_timeline=[])
    days_in_state = []
    for start, end in pairwise(np.cumsum([0, *map(len, batches)])):
        write_to_inbox(workspace, "price_days", rows[start:end])
        run_available_now(
            workspace, "price_days", with_short_ttl(market.append_features)
        )
        (group_state,) = (
            row.value.groupState
            for row in read_state_store(workspace, "features")
            if row.key.series_id == 1
        )
        days_in_state.append(len(group_state.days) // (8 * (1 + len(STATE_COLUMNS))))
    assert (
        days_in_state == [WARM_UP_ROWS, 1, 11, 1, WARM_UP_ROWS, WARM_UP_ROWS]
        and group_state.parked_through is None
    )
    assert_rows_equal(
        workspace.table("stream/features").read(),
        run_sql(workspace.data_dir, get_query_sql("stream_features")),
    )


def test_drift_windows_are_restored_when_idle_series_receives_late_rows(workspace_with):
    idle_series = made_up.feature_rows(1, 200, 20)
    other_series = made_up.feature_rows(2, 5, 0)
    workspace = workspace_with(feature_rows=pd.concat([idle_series, other_series]))
    for batch in (
        idle_series.drop(range(150, 190)),
        other_series,
        idle_series[140:190],
    ):
        write_to_inbox(workspace, "feature_rows", batch)
        run_available_now(workspace, "feature_rows", with_short_ttl(drift.watch_drift))
    expected = run_sql(workspace.data_dir, get_query_sql("stream_drift"))
    assert (
        workspace.table("state/drift").read().where("series_id = 1").count() == 180
        and expected.num_rows == 1
    )
    assert_rows_equal(
        drift.get_drift_status_table(workspace).read().select(expected.column_names),
        expected,
    )


def test_expired_ids_are_evicted_from_state_and_retries_are_still_deduplicated(
    workspace_with,
):
    workspace = workspace_with(
        model_versions=[made_up.make_model_version(1, 1, "champion", "majority")]
    )
    for request_ids in (range(20), [30], [3, 7, 25]):
        # The body of request 7 is intentionally malformed.
        write_to_inbox(
            workspace,
            "score_requests",
            [
                made_up.make_request(n, "{" if n == 7 else REQUEST_BODY)
                for n in request_ids
            ],
        )
        run_available_now(
            workspace, "score_requests", with_short_ttl(serving.answer_requests)
        )
        assert sorted(
            row.key.request_id for row in read_state_store(workspace, "responses")
        ) == list(request_ids)
    responses, quarantined = (
        workspace.table(f"stream/{name}").read().collect()
        for name in ("responses", "quarantine")
    )
    assert (
        sorted(row.request_id for row in responses)
        == [*range(7), *range(8, 20), 25, 30]
        and len(quarantined) == 1
    )


def test_batches_split_during_warm_up_match_single_batch_and_state_stays_bounded(
    spark, workspace_with
):
    rows = made_up.price_days(1, 140, 0)
    workspace = workspace_with(
        price_days=rows, event_timeline=made_up.events((rows.trade_date[64], 8))
    )
    write_to_inbox(workspace, "price_days", rows[:1])
    query = market.append_features(
        workspace, read_inbox(spark, workspace.path("inbox"), "price_days")
    ).start()
    try:
        for start, end in pairwise([1, 25, 26, 64, 139, 140]):
            query.processAllAvailable()
            write_to_inbox(workspace, "price_days", rows[start:end])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        workspace.table("stream/features").read(),
        run_sql(workspace.data_dir, get_query_sql("stream_features")),
    )
    (state_row,) = (
        spark.read.format("statestore")
        .load(workspace.path("checkpoints/features"))
        .collect()
    )
    assert len(state_row.value.groupState.days) == 8 * WARM_UP_ROWS * (
        1 + len(STATE_COLUMNS)
    )


def test_large_ids_keep_precision_when_most_symbols_have_no_new_dates(workspace_with):
    first_day, second_day = made_up.days(0, 2)
    quote_keys = [(str(symbol), first_day) for symbol in range(40)] * 2 + [
        ("7", second_day)
    ]
    rows = [
        {
            "quote_id": 2**62 + n,
            "symbol": symbol,
            "trade_date": day,
            "quote_value": 5.0,
            "received_at": datetime(2024, 6, 1),
        }
        for n, (symbol, day) in enumerate(quote_keys)
    ]
    workspace = workspace_with(feed_quotes=rows)
    for batch in (rows[:40], rows[40:]):
        write_to_inbox(workspace, "feed_quotes", batch)
        run_available_now(workspace, "feed_quotes", market.append_days)
    assert_rows_equal(
        workspace.table("stream/days").read(),
        run_sql(workspace.data_dir, get_query_sql("stream_append_days")),
    )


def test_running_query_picks_up_newly_registered_model_version(spark, workspace_with):
    workspace = workspace_with(
        model_versions=[made_up.make_model_version(1, 1, "champion", "majority")]
    )
    # The body of request 2 is intentionally malformed.
    write_to_inbox(
        workspace,
        "score_requests",
        [made_up.make_request(1, REQUEST_BODY, day=1), made_up.make_request(2, "{")],
    )
    query = serving.answer_requests(
        workspace, read_inbox(spark, workspace.path("inbox"), "score_requests")
    ).start()
    try:
        query.processAllAvailable()
        workspace.registry_log.append(
            made_up.table(
                spark,
                "model_versions",
                [made_up.make_model_version(1, 5, "champion", "persistence")],
            )
        )
        write_to_inbox(
            workspace,
            "score_requests",
            [made_up.make_request(n, REQUEST_BODY, day=n) for n in (1, 4, 5)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    responses_df = (
        workspace.table("stream/responses")
        .read()
        .select("request_id", "version_no", "proba_up")
    )
    assert sorted(responses_df.collect()) == [(1, 1, 0.25), (4, 1, 0.25), (5, 5, 1.0)]
    assert [
        row.request_id for row in workspace.table("stream/quarantine").read().collect()
    ] == [2]


def test_row_packer_round_trips_rows_in_few_size_limited_bundles():
    columns = {
        "series_id": ["b", None, "b", "a"],
        "id": [2**63 - 1, 1, None, 3],
        "price": [0.1, None, np.inf, 2.0],
    }
    batch = pa.record_batch(
        {name: values * 200 for name, values in columns.items()}
        | {"n": list(range(800))}
    )
    packer = state._RowPacker(batch.schema)
    packed = packer.pack(batch)
    assert len(packed) < 10 and max(map(len, packed["bundle"].to_pylist())) <= 4096
    assert packer.unpack(packed).sort_by("n").equals(batch)
    assert packer.unpack(packer.pack(batch[:0])).equals(batch[:0])
