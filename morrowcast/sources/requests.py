"""Parse scoring requests: JSON bodies that provide a feature row or request the latest date of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, lit

from morrowcast.columns import FEATURES, SERIES_COL
from morrowcast.functions.expressions import to_column_map, string_array_literal
from morrowcast.functions.text import is_json, parse_iso_date, trim_whitespace
from morrowcast.runtime import repartition_for_compute

# Values are read as variants because a typed field would silently coerce the string "1.5" to a number.
REQUEST_SCHEMA = "features map<string, variant>, as_of variant, _unreadable string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_unreadable"}

# Only finite numbers pass the cast, because strings, NaN and infinity are quoted when serialized to JSON.
_FINITE_NUMBER_SQL = "try_cast(to_json(value) AS double)"


def _build_errors_sql(names_sql: str, error_code: str) -> str:
    return f"transform({names_sql}, name -> named_struct('feature', name, 'error', '{error_code}'))"


def parse_requests(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Validate and parse each request body.

    ``reason`` explains why a request is malformed and is null otherwise. ``x`` holds the feature values in model
    order, ``errors`` the per-feature validation errors and ``as_of`` the feature date. If a feature name is
    duplicated, its last value is used.
    """
    body = coalesce("body", lit("{}"))
    parsed_df = (
        repartition_for_compute(requests, "request_id", "received_at")
        .withColumns(
            {
                "json": from_json(body, REQUEST_SCHEMA, _JSON_OPTIONS),
                "is_object": trim_whitespace(body).startswith("{") & is_json(body),
                "expected": string_array_literal(features),
            }
        )
        .withColumns(
            to_column_map(
                readable="is_object AND json._unreadable IS NULL",
                names="map_keys(json.features)",
                numbers=f"transform(map_values(json.features), value -> {_FINITE_NUMBER_SQL})",
                as_of_text="try_cast(json.as_of AS string)",
            )
        )
    )
    last_value_sql = (
        "get(numbers, size(names) - int(array_position(reverse(names), name)))"
    )
    feature_vector_sql = (
        f"IF(names != expected, transform(expected, name -> {last_value_sql}), numbers)"
    )
    features_df = parsed_df.withColumns(
        {"x": expr(feature_vector_sql), "as_of": parse_iso_date(col("as_of_text"))}
    )
    error_exprs = [
        _build_errors_sql("array_except(expected, names)", "missing"),
        _build_errors_sql("array_except(names, expected)", "unknown"),
        _build_errors_sql(
            "filter(expected, (name, place) -> x[place] IS NULL AND array_contains(names, name))",
            "not_number",
        ),
    ]
    reason_sql = """CASE
        WHEN NOT readable THEN 'not a JSON request object'
        WHEN size(array_except(json_object_keys(body), array('features', 'as_of'))) > 0 THEN 'unknown key'
        WHEN size(errors) > 0 THEN 'faulty features'
        WHEN as_of_text IS NOT NULL AND as_of IS NULL THEN 'as_of is no date'
        WHEN as_of IS NOT NULL AND x IS NULL THEN 'as_of without features' END"""
    return (
        features_df.withColumn(
            "errors", expr(f"IF(readable, concat({', '.join(error_exprs)}), NULL)")
        )
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            "request_id",
            SERIES_COL,
            "model_alias",
            "received_at",
            "x",
            "as_of",
            "errors",
            "reason",
            "IF(reason IS NULL, NULL, body) AS body",
        )
    )
