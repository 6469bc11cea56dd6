"""Queries that replay an input table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.operators.drift import WINDOW_COLUMNS
from morrowcast.sources.workspace import Workspace
from morrowcast.streaming import drift, market, serving
from morrowcast.streaming.inbox import StreamJob, backfill


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, arrival: str, job: StreamJob
) -> Workspace:
    workspace = Workspace.scratch(spark, data_dir)
    backfill(workspace, table_name, arrival, job)
    return workspace


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per symbol and day."""
    workspace = _replay_as_stream(
        spark, data_dir, "feed_quotes", "received_at", market.upsert_quotes
    )
    return (
        market.get_latest_quotes_table(workspace)
        .read()
        .select("symbol", DATE_COL, "quote_id", "quote_value", "received_at")
    )


def stream_append_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily rows, built from the first quote for each day, with derived columns."""
    return (
        _replay_as_stream(
            spark, data_dir, "feed_quotes", "received_at", market.append_days
        )
        .table("stream/days")
        .read()
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for each price row dated later than all previous rows in its series."""
    return (
        _replay_as_stream(
            spark, data_dir, "price_days", "row_id", market.append_features
        )
        .table("stream/features")
        .read()
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request that includes features, using the model registered as of its arrival."""
    workspace = _replay_as_stream(
        spark, data_dir, "score_requests", "received_at", serving.answer_requests
    )
    return workspace.table("stream/responses").read()


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift status of each series after all of its rows have been processed."""
    workspace = _replay_as_stream(
        spark, data_dir, "feature_rows", DATE_COL, drift.watch_drift
    )
    status_df = drift.get_drift_status_table(workspace).read()
    return status_df.select(
        SERIES_COL, *WINDOW_COLUMNS, "n_drifted", "drifted_share", "alert"
    )


def stream_serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by alias, direction and feature source."""
    return (
        _replay_as_stream(
            spark, data_dir, "serving_log", "served_at", serving.count_traffic
        )
        .table("stream/traffic")
        .read()
    )
