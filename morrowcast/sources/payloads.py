"""Parse raw responses from market data providers into daily values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from morrowcast.columns import DATE_COL
from morrowcast.functions.expressions import to_column_map
from morrowcast.functions.text import (
    parse_decimal,
    is_json,
    parse_iso_date,
    trim_whitespace,
)
from morrowcast.runtime import repartition_for_compute

# Only the first result and its first quote are used, so the rest stay unparsed strings and are not validated. Close
# prices are read as variants because a typed field would coerce the string "Infinity" to a number.
CHART_SCHEMA = "chart struct<result: array<string>>"
RESULT_SCHEMA = "meta struct<exchangeTimezoneName: string>, timestamp array<bigint>, indicators string"
INDICATORS_SCHEMA = "quote array<string>"
QUOTE_SCHEMA = "close array<variant>"

# Epoch seconds for years 1 to 9999. Values outside this range have no valid date.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def _parse_json(text: Column, schema: str) -> Column:
    return from_json(
        text,
        f"{schema}, _unreadable string",
        {"columnNameOfCorruptRecord": "_unreadable"},
    )


def _with_chart_points(payloads: DataFrame) -> DataFrame:
    utc_timestamp_sql = "timestamp_ntz'1970-01-01' + seconds * INTERVAL '1' SECOND"
    local_date_sql = f"IF(seconds {_VALID_EPOCH_RANGE_SQL}, date(convert_timezone('UTC', zone, {utc_timestamp_sql})), NULL)"
    close_value_sql = "try_cast(to_json(close) AS double)"
    body = when(col("provider") == "chart", col("body"))
    return (
        payloads.withColumns(
            {"json": _parse_json(body, CHART_SCHEMA), "is_json": is_json(body)}
        )
        .withColumn("result", _parse_json(get("json.chart.result", 0), RESULT_SCHEMA))
        .withColumn(
            "quote",
            _parse_json(
                get(from_json("result.indicators", INDICATORS_SCHEMA).quote, 0),
                QUOTE_SCHEMA,
            ),
        )
        .withColumns(
            to_column_map(
                zone="try_reflect('java.time.ZoneId', 'of', coalesce(result.meta.exchangeTimezoneName, 'Z'))",
                times="coalesce(result.timestamp, array())",
                closes="coalesce(quote.close, array())",
            )
        )
        .withColumns(to_column_map(chart_fault=f"""CASE
                    WHEN NOT is_json OR coalesce(json._unreadable, result._unreadable) IS NOT NULL THEN 'not chart JSON'
                    WHEN result IS NULL THEN 'no result'
                    WHEN result.meta.exchangeTimezoneName IS NULL OR zone IS NULL THEN 'unknown time zone'
                    WHEN size(times) = 0 THEN NULL
                    WHEN size(times) != size(closes) THEN 'timestamps and closes differ in number'
                    WHEN exists(closes, close -> {close_value_sql} IS NULL AND to_json(close) != 'null') THEN 'not chart JSON'
                    END"""))
        .withColumns(
            to_column_map(
                chart_points=f"""IF(chart_fault IS NULL, zip_with(times, closes, (seconds, close) ->
                    named_struct('{DATE_COL}', {local_date_sql}, 'quote_value', {close_value_sql})), NULL)"""
            )
        )
    )


def _with_observation_points(payloads: DataFrame) -> DataFrame:
    def parse_point(fields):
        date_text = trim_whitespace(get(fields, 0))
        value_text = trim_whitespace(get(fields, 1))
        return struct(
            parse_iso_date(date_text).alias(DATE_COL),
            parse_decimal(value_text).alias("quote_value"),
        )

    body = when(col("provider") == "observations", col("body"))
    lines = F.filter(split(body, "\n"), lambda line: trim_whitespace(line) != "")
    records = transform(
        F.filter(lines, lambda _, index: index > 0), lambda line: split(line, ",")
    )
    return payloads.withColumn("observed_points", transform(records, parse_point))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its parsed ``points``, or the ``reason`` the whole payload was rejected."""
    parsed_df = _with_observation_points(
        _with_chart_points(
            repartition_for_compute(
                payloads.dropDuplicates(["payload_id"]), "payload_id", "symbol"
            )
        )
    )
    reason_sql = f"""CASE
        WHEN provider NOT IN ('chart', 'observations') THEN 'unknown provider'
        WHEN body IS NULL OR body = '' THEN 'no body'
        WHEN provider = 'chart' THEN chart_fault
        WHEN exists(observed_points, point -> point.{DATE_COL} IS NULL) THEN 'line without a real date' END"""
    return parsed_df.withColumn("reason", expr(reason_sql)).selectExpr(
        "payload_id",
        "symbol",
        "provider",
        "fetched_at",
        "reason",
        "IF(reason IS NULL, NULL, body) AS body",
        "IF(reason IS NULL, coalesce(chart_points, observed_points), NULL) AS points",
    )


def get_malformed_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected payloads with their body and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop("points")


def extract_payload_values(parsed_df: DataFrame) -> DataFrame:
    """Explode payloads into one row per non-null value, with its index in the body as ``position_no``."""
    points = parsed_df.select(
        "payload_id",
        "symbol",
        "fetched_at",
        posexplode("points").alias("position_no", "point"),
    )
    return points.select(
        "payload_id", "position_no", "symbol", "point.*", "fetched_at"
    ).dropna(subset=[DATE_COL, "quote_value"])
