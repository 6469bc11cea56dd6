"""Input table schemas and a reader that checks for their required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import CANDIDATES, FEATURES, TARGET_COLS


class ContractError(ValueError):
    """Raised when data violates the contract that a job depends on."""


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


LEVEL_COLUMNS = ("price", "peer_price", "fx_index", "fear_index", "risk_index")
DERIVED_COLUMNS = (
    "price_return",
    "peer_return",
    "price_lag_1",
    "price_lag_3",
    "price_lag_7",
    "peer_lag_1",
    "peer_lag_3",
    "peer_lag_7",
    "price_volatility_7d",
    "price_volatility_30d",
    "peer_volatility_7d",
    "peer_volatility_30d",
    "spread",
)
PRICE_FIELDS = {
    **_columns_of_type("double", *LEVEL_COLUMNS, *DERIVED_COLUMNS),
    **_columns_of_type("int", "event_flag", "event_severity"),
    **_columns_of_type("string", "event_type", "event_description"),
}
EVENT_FIELDS = {
    "event_type": "string",
    "event_description": "string",
    "event_severity": "double",
}
MODEL_FIELDS = {
    "intercept": "double",
    "inputs": "array<struct<feature: string, clip_low: double, clip_high: double, center: double, "
    "divisor: double, weight: double>>",
    "nodes": "array<struct<tree_no: int, node_no: int, feature: string, threshold: double, left_no: int, "
    "right_no: int, cover: int, gain: double, leaf_value: double>>",
}
# Kernel models and neural networks need an extra column, which is optional in registries without such models.
MODEL_PARAMETER_FIELDS = {
    **MODEL_FIELDS,
    "layers": "array<struct<weights: array<double>, bias: array<double>>>",
}
# Model lineage metadata. Absent for externally registered versions.
MODEL_LINEAGE_FIELDS = _columns_of_type(
    "string", "kind", "training_run", "promotion_reason"
)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "series_config": {
        "series_id": "bigint",
        **_columns_of_type(
            "string",
            "series_name",
            "price_symbol",
            "peer_symbol",
            "fx_symbol",
            "fear_symbol",
        ),
        **_columns_of_type("string", "prices_sha256", "events_sha256"),
    },
    "price_days": {
        "row_id": "bigint",
        "series_id": "bigint",
        "trade_date": "date",
        **PRICE_FIELDS,
    },
    "event_timeline": {"event_id": "bigint", "event_date": "date", **EVENT_FIELDS},
    "landed_files": {
        "file_id": "bigint",
        "series_id": "bigint",
        "file_path": "string",
        "body": "string",
    },
    "feed_payloads": {
        "payload_id": "bigint",
        "symbol": "string",
        "provider": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "feed_quotes": {
        "quote_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "quote_value": "double",
        "received_at": "timestamp_ntz",
    },
    "feature_rows": {
        "series_id": "bigint",
        "trade_date": "date",
        **_columns_of_type("double", *TARGET_COLS, *FEATURES),
    },
    "forecasts": {
        "series_id": "bigint",
        "trade_date": "date",
        "window_no": "int",
        "label": "int",
        "next_return": "double",
        **_columns_of_type(
            "double", *(f"proba_{candidate}" for candidate in CANDIDATES)
        ),
    },
    "model_versions": {
        "model_id": "bigint",
        "series_id": "bigint",
        "version_no": "bigint",
        "model_alias": "string",
        "candidate": "string",
        "registered_at": "timestamp_ntz",
        **MODEL_FIELDS,
    },
    "score_requests": {
        "request_id": "bigint",
        "series_id": "bigint",
        "model_alias": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "serving_log": {
        "log_id": "bigint",
        "series_id": "bigint",
        "served_at": "timestamp_ntz",
        **_columns_of_type("string", "model_alias", "direction", "data_source"),
        "latency_seconds": "double",
    },
    "drift_runs": {
        "run_id": "bigint",
        "series_id": "bigint",
        "checked_at": "timestamp_ntz",
        "current_end": "date",
        "drifted_share": "double",
        "prediction_drift": "boolean",
        "alert": "boolean",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`ContractError` listing every missing required column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ContractError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name], name
    )
