"""Tests for parsing provider responses and scoring requests. All bodies are synthetic, most deliberately malformed."""

from __future__ import annotations

import json
from datetime import date, datetime

from morrowcast.columns import FEATURES
from morrowcast.sources.payloads import parse_payloads, extract_payload_values
from morrowcast.sources.requests import parse_requests
from tests import made_up

NEW_YEAR_UTC = 1_735_689_600


def make_chart_payload(timezone, timestamps, closes):
    result = {
        "meta": {"exchangeTimezoneName": timezone},
        "timestamp": timestamps,
        "indicators": {"quote": [{"close": closes}]},
    }
    return json.dumps({"chart": {"result": [result]}})


def parse(spark, provider, *bodies):
    rows = [
        {
            "payload_id": n,
            "symbol": "A",
            "provider": provider,
            "fetched_at": datetime(2025, 1, 1),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    parsed_df = parse_payloads(made_up.table(spark, "feed_payloads", rows * 2))
    values_df = extract_payload_values(parsed_df).select(
        "payload_id", "position_no", "trade_date", "quote_value"
    )
    return [row.reason for row in parsed_df.orderBy("payload_id").collect()], sorted(
        values_df.collect()
    )


def test_chart_trade_dates_use_exchange_timezone(spark):
    reasons, values = parse(
        spark,
        "chart",
        make_chart_payload(
            "America/New_York",
            [NEW_YEAR_UTC, None, NEW_YEAR_UTC + 86_400, NEW_YEAR_UTC + 1],
            [1.5, 2, None, 4],
        ),
        make_chart_payload("Asia/Tokyo", [NEW_YEAR_UTC - 1], [-3]),
        make_chart_payload("UTC", None, None),
    )
    assert reasons == [None] * 3
    assert values == [
        (0, 0, date(2024, 12, 31), 1.5),
        (0, 3, date(2024, 12, 31), 4.0),
        (1, 0, date(2025, 1, 1), -3.0),
    ]


def test_rejects_malformed_charts_with_reason(spark):
    valid_body = make_chart_payload("UTC", [NEW_YEAR_UTC], [1])
    cases = {
        valid_body[:-1]: "not chart JSON",
        "<html>busy</html>": "not chart JSON",
        valid_body + "<html>oops": "not chart JSON",
        valid_body + ",1": "not chart JSON",
        make_chart_payload("UTC", [1], ["Infinity"]): "not chart JSON",
        make_chart_payload("UTC", [1], [float("nan")]): "not chart JSON",
        make_chart_payload("UTC", [1, 2], [1, "2"]): "not chart JSON",
        '{"chart":{"result":[]}}': "no result",
        make_chart_payload("Nowhere/Town", [1], [1]): "unknown time zone",
        make_chart_payload(None, [1], [1]): "unknown time zone",
        make_chart_payload(
            "UTC", [1, 2], [1]
        ): "timestamps and closes differ in number",
        None: "no body",
    }
    assert parse(spark, "chart", *cases) == (list(cases.values()), [])


def test_parses_only_first_result_and_first_quote(spark):
    body = json.loads(make_chart_payload("UTC", [NEW_YEAR_UTC], [0.1 + 0.2]))
    body["chart"]["result"][0]["indicators"]["quote"] += [{"close": "n/a"}, 7]
    body["chart"]["result"] += [{"timestamp": "x"}, []]
    assert parse(spark, "chart", f" {json.dumps(body)}\n") == (
        [None],
        [(0, 0, date(2025, 1, 1), 0.1 + 0.2)],
    )


def test_observations_skip_missing_values_and_reject_invalid_dates(spark):
    reasons, values = parse(
        spark,
        "observations",
        "day,value\r\n2025-01-02,.\r\n\r\n 2025-01-03 , 1e1 ,x\r\n2025-01-06\n2025-01-07,NaN\n2025-01-03,-.5",
        "day,value\n2025-01-02,1\n2025-02-30,2\n",
        "day,value\n",
    )
    assert reasons == [None, "line without a real date", None]
    assert values == [(0, 1, date(2025, 1, 3), 10.0), (0, 4, date(2025, 1, 3), -0.5)]


REQUEST_FEATURES = {name: index / 7 for index, name in enumerate(FEATURES)}


def collect_parsed_requests(spark, *bodies):
    requests_df = made_up.table(
        spark,
        "score_requests",
        [made_up.make_request(n, body) for n, body in enumerate(bodies)],
    )
    return parse_requests(requests_df).orderBy("request_id").collect()


def test_accepts_well_formed_requests(spark):
    duplicate_key_body = json.dumps({"features": REQUEST_FEATURES}).replace(
        '{"fx_index"', '{"macd": "replaced below", "fx_index"'
    )
    rows = collect_parsed_requests(
        spark,
        None,
        {},
        {"features": None, "as_of": None},
        {"as_of": "2024-02-29", "features": dict(reversed(REQUEST_FEATURES.items()))},
        duplicate_key_body,
    )
    assert [row.reason for row in rows] == [None] * 5
    assert [row.x for row in rows] == [None] * 3 + [list(REQUEST_FEATURES.values())] * 2
    assert [row.as_of for row in rows] == [None, None, None, date(2024, 2, 29), None]


def test_rejects_malformed_requests(spark):
    bodies = [
        "",
        "null",
        "[]",
        "7",
        "{} x",
        "{}}",
        "{'features': null}",
        json.dumps({"features": REQUEST_FEATURES})[:-1],
    ]
    bodies += ['{},"complete":true} junk', '{},"x"] junk', "{},{}"]
    bodies += [
        {"features": []},
        {"features": {}},
        {"features": REQUEST_FEATURES, "debug": None},
        {"as_of": "2024-01-02"},
    ]
    bodies += [
        {"features": REQUEST_FEATURES, "as_of": day}
        for day in ("2023-02-29", "2024-1-2", "2024-01-02T00:00", 20240102, "")
    ]
    assert all(row.reason for row in collect_parsed_requests(spark, *bodies))


def test_reports_invalid_features_by_name(spark):
    invalid_features = {
        "macd": "1.5",
        "rsi_14": True,
        "mom_21": None,
        "mom_63": [1],
        "spread": float("inf"),
        "Bb_width": 1,
    }
    body = json.dumps(
        {
            "features": {
                name: value
                for name, value in (REQUEST_FEATURES | invalid_features).items()
                if name != "bb_width"
            }
        }
    )
    (row,) = collect_parsed_requests(spark, body.replace("Infinity", "1e999"))
    expected = {"bb_width": "missing", "Bb_width": "unknown"} | dict.fromkeys(
        list(invalid_features)[:5], "not_number"
    )
    assert sorted(row.errors) == sorted(expected.items())
