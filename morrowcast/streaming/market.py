"""Streaming jobs that incrementally update market tables from quotes and prices."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from morrowcast.columns import DATE_COL, FEATURES, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.numeric import all_finite
from morrowcast.operators import features, market
from morrowcast.operators.contracts import OWN_PRICE_CHECKS
from morrowcast.runtime import repartition_for_compute
from morrowcast.sources.store import Table
from morrowcast.sources.workspace import Workspace
from morrowcast.streaming.inbox import for_each_batch
from morrowcast.streaming.state import (
    FROM_STATE_COLUMN,
    SERIES_STATE_TTL,
    advancing,
    with_state_offload,
    with_series_history,
)


def get_latest_quotes_table(workspace: Workspace) -> Table:
    """Return the table holding the latest quote for each symbol and day."""
    return workspace.table("stream/latest_quotes")


def upsert_quotes(workspace: Workspace, quotes: DataFrame) -> DataStreamWriter:
    """Upsert quotes into the table returned by :func:`get_latest_quotes_table`.

    Each batch writes only its own latest quote per symbol and day. Quotes may arrive arbitrarily late.
    """
    table = get_latest_quotes_table(workspace)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.upsert(batch_df, ["symbol", DATE_COL], ["received_at", "quote_id"], tag)

    return for_each_batch(
        workspace, "latest_quotes", market.filter_valid_quotes(quotes), process_batch
    )


def _build_append_writer(
    workspace: Workspace,
    name: str,
    history_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    output_table = workspace.table(f"stream/{name}")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        output_table.append(
            transform(repartition_for_compute(batch_df, SERIES_COL)), tag
        )

    return for_each_batch(
        workspace,
        name,
        history_df,
        with_state_offload(
            process_batch, workspace.table(f"state/{name}"), output_table
        ),
    )


def append_days(
    workspace: Workspace, quotes: DataFrame, idle: timedelta = SERIES_STATE_TTL
) -> DataStreamWriter:
    """Append each symbol's new daily prices and their derived columns to ``stream/days``.

    Only the first valid quote for a newer date is used. Duplicates, corrections and late data never update stored rows.
    """
    prices = quotes.dropna(subset="symbol").selectExpr(
        f"symbol AS {SERIES_COL}",
        DATE_COL,
        "quote_id",
        "quote_value AS price",
        "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', received_at) AS moment",
    )
    valid_df = market.filter_valid_prices(prices, OWN_PRICE_CHECKS)
    history_df = with_series_history(
        valid_df,
        ["moment", "quote_id"],
        advancing,
        ["price"],
        market.LOOKBACK_ROWS,
        idle,
    )

    def compute_price_columns(df: DataFrame) -> DataFrame:
        new_df = market.with_price_columns(df, price="price").where(
            f"NOT {FROM_STATE_COLUMN}"
        )
        derived_cols = [name for name in new_df.columns if name.startswith("price_")]
        return new_df.select(
            col(SERIES_COL).alias("symbol"),
            DATE_COL,
            "quote_id",
            "price",
            *derived_cols,
        )

    return _build_append_writer(workspace, "days", history_df, compute_price_columns)


def append_features(
    workspace: Workspace, prices: DataFrame, idle: timedelta = SERIES_STATE_TTL
) -> DataStreamWriter:
    """Append the features of every price row that advances its series to ``stream/features``.

    A series is remembered by its last 63 days and its running averages. Once it has been ``idle`` for so long, all but
    its last day move to ``state/features`` until it returns. Events are read anew for each batch.
    """

    def merge_state(records: np.ndarray) -> np.ndarray:
        state_pdf = features.advance_state(
            pd.DataFrame(advancing(records)), records[FROM_STATE_COLUMN].sum()
        )
        return np.rec.fromarrays(
            [state_pdf[name] for name in records.dtype.names], records.dtype
        )

    valid_df = market.filter_valid_prices(prices).select(
        *SERIES_DATE_KEY, "row_id", *features.INPUT_COLUMNS
    )
    history_df = with_series_history(
        valid_df,
        ["row_id"],
        merge_state,
        features.STATE_COLUMNS,
        features.WARM_UP_ROWS,
        idle,
    )

    def compute_features(df: DataFrame) -> DataFrame:
        features_df = features.with_features(
            market.with_events(df, workspace.source("event_timeline")), carried=True
        )
        return (
            features_df.where(f"NOT {FROM_STATE_COLUMN}")
            .select(*SERIES_DATE_KEY, *FEATURES)
            .where(all_finite(*FEATURES))
        )

    return _build_append_writer(workspace, "features", history_df, compute_features)
