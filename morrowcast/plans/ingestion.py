"""Incrementally ingest new daily prices from provider feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from morrowcast.columns import SERIES_DATE_KEY
from morrowcast.operators.contracts import PRICE_CHECKS, find_row_violations
from morrowcast.operators.market import (
    get_latest_daily_values,
    get_history_tails,
    build_new_days,
    build_price_history,
)
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.sources.payloads import (
    get_malformed_payloads,
    parse_payloads,
    extract_payload_values,
)
from morrowcast.sources.workspace import Workspace

PAYLOAD_ARRIVAL_ORDER = ("fetched_at", "payload_id", "position_no")


def read_feed(workspace: Workspace, payloads: DataFrame) -> DataFrame:
    """Return the values from well-formed payloads and write malformed ones to ``rejects/payloads`` with a reason."""
    parsed = materialize(parse_payloads(payloads))
    workspace.table("rejects/payloads").replace(get_malformed_payloads(parsed))
    return extract_payload_values(parsed)


def ingest(workspace: Workspace, end: date | None = None) -> DataFrame:
    """Append each series' rows after its last stored date, up to ``end``, to the live prices and return them.

    Stored rows are immutable and the append is atomic, so reruns are idempotent. If any new row of a series is invalid,
    all its new rows are rejected and the violations are written to ``rejects/refused_series``.
    """
    daily_values, history_tails = run_concurrently(
        workspace.spark,
        lambda: get_latest_daily_values(
            read_feed(workspace, workspace.source("feed_payloads")),
            PAYLOAD_ARRIVAL_ORDER,
        ),
        lambda: materialize(get_history_tails(build_price_history(workspace.prices()))),
    )
    new_rows = materialize(
        build_new_days(
            history_tails, daily_values, workspace.source("series_config"), end
        )
    )
    appended, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.live_prices.append(
            new_rows.filter("NOT refused").drop("refused")
        ),
        lambda: workspace.table("rejects/refused_series").replace(
            find_row_violations(new_rows, PRICE_CHECKS, SERIES_DATE_KEY)
        ),
    )
    return appended
