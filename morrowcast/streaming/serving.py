"""Streaming jobs that score requests and count served predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.operators.registry import SERIES_ALIAS, with_version_as_of
from morrowcast.operators.scoring import predicted_direction, score_by_model_id
from morrowcast.operators.serving_log import TRAFFIC_KEYS, traffic_counts
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.requests import parse_requests
from morrowcast.sources.workspace import Workspace
from morrowcast.streaming.inbox import for_each_batch
from morrowcast.streaming.state import ID_STATE_TTL, deduplicate_stream


def answer_requests(
    workspace: Workspace,
    requests: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    idle: timedelta = ID_STATE_TTL,
) -> DataStreamWriter:
    """Score each request that includes features exactly once, using the model version as of its receipt time.

    The registry is reloaded for each batch, so new versions need no restart. Responses go to ``stream/responses`` and
    malformed requests to ``stream/quarantine``. A version without parameters is treated as a missing model. IDs older
    than ``idle`` are evicted from the state store; later retries are deduplicated against ``state/requests``.
    """
    responses_table = workspace.table("stream/responses")
    quarantine_table = workspace.table("stream/quarantine")

    def score_requests(parsed_df: DataFrame) -> DataFrame:
        versions = workspace.registry()
        scorable_df = parsed_df.filter("reason IS NULL AND x IS NOT NULL").select(
            "request_id", *SERIES_ALIAS, "received_at", "x"
        )
        resolved_df = materialize(
            with_version_as_of(scorable_df, versions, "received_at", "request_id")
        )
        return score_by_model_id(resolved_df, versions, "request_id").select(
            "request_id",
            *(
                when(col("proba_up").isNotNull(), col(name)).alias(name)
                for name in ("version_no", "candidate")
            ),
            "proba_up",
            predicted_direction(settings.backtest.threshold).alias("direction"),
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        parsed_df = materialize(parse_requests(batch_df))
        run_concurrently(
            workspace.spark,
            lambda: responses_table.append(score_requests(parsed_df), tag),
            lambda: quarantine_table.append(
                parsed_df.dropna(subset="reason").drop("x", "as_of"), tag
            ),
        )

    seen_ids_table = workspace.table("state/requests")
    return for_each_batch(
        workspace,
        "responses",
        *deduplicate_stream(
            requests, "request_id", process_batch, seen_ids_table, idle
        ),
    )


def count_traffic(
    workspace: Workspace, log: DataFrame, idle: timedelta = ID_STATE_TTL
) -> DataStreamWriter:
    """Keep running counts of served predictions in ``stream/traffic``. No entry is too late to count."""
    traffic_table = workspace.table("stream/traffic")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        counts = traffic_counts(batch_df)
        agg_exprs = to_aliased_columns(
            n_predictions="sum(n_predictions)", last_served_at="max(last_served_at)"
        )
        traffic_table.replace(
            counts.union(traffic_table.read(counts.schema))
            .groupBy(*TRAFFIC_KEYS)
            .agg(*agg_exprs),
            tag,
        )

    entries = log.select("log_id", "served_at", *TRAFFIC_KEYS)
    seen_ids_table = workspace.table("state/traffic")
    return for_each_batch(
        workspace,
        "traffic",
        *deduplicate_stream(entries, "log_id", process_batch, seen_ids_table, idle),
    )
