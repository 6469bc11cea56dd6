"""Builders for small synthetic test tables. None of this is real market data."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowcast.columns import CANDIDATES, FEATURES
from morrowcast.settings import DEFAULT_SETTINGS
from morrowcast.sources.tables import TABLE_SCHEMAS, to_ddl

TEST_START = date(2024, 1, 1)

# The full default protocol, with models small enough to train quickly.
SMALL_MODEL_SETTINGS = DEFAULT_SETTINGS.changed(
    {
        "models": {
            "svm": {"params": {"landmarks": 32}, "grid": {"c": (0.1, 1.0)}},
            "forest": {"params": {"trees": 20}, "grid": {"depth": (2, 4)}},
            "network": {
                "params": {"layers": (8, 4), "max_epochs": 20},
                "grid": {"rate": (0.05, 0.2)},
            },
            "boosted": {
                "params": {"trees": 15, "rate": 0.2},
                "grid": {"leaves": (2, 4)},
                "space": {},
            },
        }
    }
)


def make_arrow_table(name: str, rows: pd.DataFrame | list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null; NaN is preserved."""
    records = rows.to_dict("records") if isinstance(rows, pd.DataFrame) else rows
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    )


def table(spark: SparkSession, name: str, rows: pd.DataFrame | list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def write_tables(folder: str, **tables: pd.DataFrame | list[dict]) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")


def days(n_before: int, n_after: int) -> list[date]:
    """Return consecutive weekdays: ``n_before`` before the out-of-sample period and ``n_after`` within it."""
    return list(pd.bdate_range(end="2023-12-29", periods=n_before).date) + list(
        pd.bdate_range(TEST_START, periods=n_after).date
    )


def price_days(
    series_id: int, n_before: int, n_after: int, momentum: float = 0.0
) -> pd.DataFrame:
    """Generate random-walk prices with consistent derived columns. ``momentum`` autocorrelates the returns."""
    rng = np.random.default_rng(series_id)
    n = n_before + n_after
    log_returns = rng.normal(0, 0.01, n)
    for day in range(1, n):
        log_returns[day] += momentum * log_returns[day - 1]
    rows = pd.DataFrame(
        {
            "row_id": series_id * 100_000 + np.arange(n),
            "series_id": series_id,
            "trade_date": days(n_before, n_after),
        }
    )
    rows["price"] = (70 * np.exp(log_returns.cumsum())).round(2)
    rows["peer_price"] = (rows.price * 0.96 + rng.normal(0, 0.3, n)).round(2)
    rows["fx_index"] = (95 + rng.normal(0, 0.2, n).cumsum()).round(2)
    rows["fear_index"] = (20 * np.exp(rng.normal(0, 0.01, n).cumsum())).round(2)
    rows["risk_index"] = np.repeat(rng.uniform(50, 150, n), 5)[:n].round(2)
    for prefix, prices in (("price", rows.price), ("peer", rows.peer_price)):
        rows[f"{prefix}_return"] = 100 * (prices / prices.shift() - 1)
        for lag in (1, 3, 7):
            rows[f"{prefix}_lag_{lag}"] = prices.shift(lag)
        for window in (7, 30):
            rows[f"{prefix}_volatility_{window}d"] = (
                rows[f"{prefix}_return"].rolling(window).std()
            )
    return rows.assign(
        spread=rows.price - rows.peer_price,
        event_flag=0,
        event_severity=0,
        event_type="none",
        event_description="none",
    )


def events(*dated_severities: tuple[date, float]) -> list[dict]:
    return [
        {
            "event_id": event_id,
            "event_date": day,
            "event_type": "outage",
            "event_description": "invented",
            "event_severity": severity,
        }
        for event_id, (day, severity) in enumerate(dated_severities)
    ]


def feature_rows(
    series_id: int, n_before: int, n_after: int, signal: float = 1.5
) -> pd.DataFrame:
    """Generate random features where only ``mom_21`` is predictive. One is a near-duplicate, one all zero, one constant."""
    rng = np.random.default_rng(series_id)
    n = n_before + n_after
    rows = pd.DataFrame(rng.standard_t(6, (n, len(FEATURES))), columns=list(FEATURES))
    rows["price_volatility_30d"] = rows.price_volatility_7d + rng.normal(0, 0.01, n)
    rows["event_flag_binary"] = (rng.random(n) < 0.2).astype(float)
    rows["high_severity_flag"] = 0.0
    rows["spread"] = 3.3
    label = (rng.random(n) < 1 / (1 + np.exp(-signal * rows.mom_21))).astype(float)
    next_return = (2 * label - 1) * rng.uniform(0.001, 0.02, n)
    return rows.assign(
        series_id=series_id,
        trade_date=days(n_before, n_after),
        label=label,
        next_return=next_return,
    )


def with_duplicate_and_invalid_rows(valid_rows: pd.DataFrame) -> pd.DataFrame:
    """Add duplicates and invalid rows (on otherwise unused dates) to the feature rows, then shuffle them."""
    invalid_rows = valid_rows.head(4).assign(
        trade_date=[date(2023, 12, day) for day in (2, 9, 16, 23)]
    )
    for i, (column, value) in enumerate(
        [("label", 2.0), ("macd", np.inf), ("rsi_14", np.nan), ("next_return", np.nan)]
    ):
        invalid_rows.iloc[i, invalid_rows.columns.get_loc(column)] = value
    return pd.concat([valid_rows, valid_rows.iloc[::7], invalid_rows]).sample(
        frac=1, random_state=0
    )


def make_predictions(series_id: int, n: int, **skill: float) -> pd.DataFrame:
    """Generate predictions where the named candidates have predictive skill. Probabilities are rounded, so many tie."""
    rng = np.random.default_rng(series_id)
    label = (rng.random(n) < 0.52).astype(int)
    sign = 2 * label - 1
    rows = pd.DataFrame(
        {
            "series_id": series_id,
            "trade_date": days(0, n),
            "window_no": np.arange(n) // 63,
            "label": label,
        }
    )
    rows["next_return"] = sign * rng.uniform(0.001, 0.02, n)
    for candidate in CANDIDATES:
        rows[f"proba_{candidate}"] = (
            1 / (1 + np.exp(-skill.get(candidate, 0) * sign - rng.normal(size=n)))
        ).round(2)
    hard_predictions = {
        f"proba_{name}": rows[f"proba_{name}"].round()
        for name in ("persistence", "stratified")
    }
    return rows.assign(proba_majority=0.52, proba_buy_and_hold=1.0, **hard_predictions)


def make_model_version(
    series_id: int, version_no: int, alias: str | None, candidate: str, **overrides
) -> dict:
    return {
        "model_id": 1000 * series_id + version_no,
        "series_id": series_id,
        "version_no": version_no,
        "model_alias": alias,
        "candidate": candidate,
        "registered_at": datetime(2025, 1, version_no),
        "intercept": 0.25,
        "inputs": [],
        "nodes": [],
    } | overrides


def make_request(
    request_id: int,
    body: dict | str | None,
    series_id: int | None = 1,
    day: int = 20,
    alias: str = "champion",
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "series_id": series_id,
        "model_alias": alias,
        "received_at": datetime(2025, 1, day),
        "body": body_text,
    }


def make_feed_tables(prices: pd.DataFrame) -> dict[str, list[dict]]:
    """Build the series config and provider payloads from which the given price rows can be ingested."""
    symbol_fields = {
        "price": "price_symbol",
        "peer_price": "peer_symbol",
        "fx_index": "fx_symbol",
        "fear_index": "fear_symbol",
    }
    config, payloads = [], []
    for series_id, rows in prices.groupby("series_id"):
        config.append(
            {"series_id": series_id}
            | {
                field: f"{column}-{series_id}"
                for column, field in symbol_fields.items()
            }
        )
        for column in symbol_fields:
            payloads.append(
                {
                    "payload_id": len(payloads),
                    "symbol": f"{column}-{series_id}",
                    "provider": "observations",
                    "fetched_at": datetime(2025, 1, 1),
                    "body": rows[["trade_date", column]].to_csv(index=False),
                }
            )
    return {"series_config": config, "feed_payloads": payloads}
