from __future__ import annotations

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array

from morrowcast.columns import FEATURES, SERIES_DATE_KEY
from morrowcast.functions import rolling
from morrowcast.operators import contracts
from morrowcast.operators.features import (
    build_dataset,
    unlabelled_features,
    with_indicators,
    with_outcomes,
)
from morrowcast.operators.market import build_price_history, filter_trailing_years
from morrowcast.operators.smoothing import EmaSpec, with_emas
from tests import made_up
from tests.compare import assert_rows_equal


def make_series_df(spark, **columns):
    """Build a single-series DataFrame with the given columns as doubles."""
    values = [
        [None if value is None else float(value) for value in column]
        for column in columns.values()
    ]
    rows = [
        (1, day, *row) for day, *row in zip(made_up.days(0, len(values[0])), *values)
    ]
    return spark.createDataFrame(
        rows,
        "series_id bigint, trade_date date, "
        + ", ".join(f"{name} double" for name in columns),
    )


def column(df, col):
    return [
        row[0] for row in df.select(col, "trade_date").orderBy("trade_date").collect()
    ]


def test_rolling_expressions(spark):
    df = make_series_df(
        spark, gappy=[10, None, 12, 0, 5], growing=[1, np.e, np.e**3, 1, 1]
    )
    assert column(df, rolling.forward_fill("gappy")) == [10, 10, 12, 0, 5]
    assert column(df, rolling.percent_return("gappy")) == [None, None, None, -100, None]
    assert column(df, rolling.rolling("avg", "gappy", 2)) == [None, None, None, 6, 2.5]
    assert column(df, rolling.log_return("growing", 1)) == pytest.approx(
        [None, 1, 2, -3, 0]
    )


def test_drops_rows_with_null_next_return(spark):
    labelled_df = with_outcomes(
        make_series_df(
            spark, price=[10, 8, 8, 10, 10], price_return=[0.5, -0.2, None, 0.3, 0.0]
        )
    )
    assert column(labelled_df, "label") == [0, 1, 0]
    assert column(labelled_df, "next_return") == pytest.approx([-0.2, 0.25, 0])


@pytest.mark.parametrize(
    "prices, rsi", [(range(1, 41), 100), (range(41, 1, -1), 0), ([71.3] * 40, None)]
)
def test_indicators_on_linear_and_constant_prices(spark, prices, rsi):
    rows = (
        with_indicators(make_series_df(spark, price=prices))
        .orderBy("trade_date")
        .collect()
    )
    assert [row.rsi_14 for row in rows] == pytest.approx([None] * 14 + [rsi] * 26)
    assert [
        sum(row[name] is None for row in rows)
        for name in ("macd", "macd_hist", "bb_width")
    ] == [25, 33, 19]
    if rsi is None:
        assert (rows[-1].macd, rows[-1].bb_width, rows[-1].bb_pct_b) == (
            pytest.approx(0, abs=1e-14),
            0,
            None,
        )


def test_emas_match_pandas_across_multiple_blocks(spark):
    values = pd.Series(np.random.default_rng(0).normal(0, 1000, 9000)).mask(
        np.arange(9000) < 150
    )
    alphas = {"fast": 0.99, "usual": 0.2, "slow": 0.001}
    df = spark.createDataFrame(
        pd.DataFrame({"key": 1, "n": np.arange(1, 9001), "x": values})
    )
    ema_specs = [
        EmaSpec(name, "nanvl(x, NULL)", alpha) for name, alpha in alphas.items()
    ]
    expected = pd.DataFrame(
        {"n": np.arange(1, 9001)}
        | {name: values.ewm(alpha=a, adjust=False).mean() for name, a in alphas.items()}
    )
    assert_rows_equal(
        with_emas(df, ema_specs, ["key"], "n").select("n", *alphas), expected
    )


def test_trailing_years_cutoff_clamps_leap_day_to_feb_28(spark):
    days = [
        date(2019, 2, 27),
        date(2019, 2, 28),
        date(2023, 2, 27),
        date(2023, 2, 28),
        date(2024, 2, 29),
    ]
    df = spark.createDataFrame(
        [(1, day) for day in days], "series_id bigint, trade_date date"
    )
    assert column(filter_trailing_years(df), "within_years") == [5, 3, 1, 1]


def compute_features(spark, prices, build_fn=unlabelled_features, events=()):
    history_df = build_price_history(made_up.table(spark, "price_days", prices))
    return build_fn(
        history_df, made_up.table(spark, "event_timeline", made_up.events(*events))
    )


def test_event_flags(spark):
    prices = made_up.price_days(1, 70, 0)
    events = list(zip(prices.trade_date[-6:], [0, 3, 6, 7, 10, 11]))
    flags = column(
        compute_features(spark, prices, events=events),
        array("event_flag_binary", "high_severity_flag"),
    )
    assert flags == [[0, 0], [0, 0], [1, 0], [1, 0], [1, 1], [1, 1], [0, 0]]


def test_features_have_no_lookahead_or_cross_series_leakage(spark):
    original = made_up.price_days(1, 100, 30)
    modified = pd.concat(
        [
            original[:100],
            made_up.price_days(2, 100, 30)[100:].assign(series_id=1),
            made_up.price_days(3, 90, 9),
        ]
    )
    before, after = (
        compute_features(spark, prices.sample(frac=1, random_state=0), build_dataset)
        .where("series_id = 1 AND trade_date < '2024-01-01'")
        .toArrow()
        for prices in (original, modified)
    )
    assert before.num_rows == 100 - 63
    assert_rows_equal(
        before.select([*SERIES_DATE_KEY, *FEATURES]),
        after.select([*SERIES_DATE_KEY, *FEATURES]),
        rtol=0,
        atol=0,
    )
    # Sanity check: next_return does look ahead, so the same comparison must fail for it.
    with pytest.raises(AssertionError):
        assert_rows_equal(
            before.select([*SERIES_DATE_KEY, "next_return"]),
            after.select([*SERIES_DATE_KEY, "next_return"]),
        )


def test_reports_all_price_contract_violations(spark):
    invalid_cases = [
        ("price", -3.0, "in_range"),
        ("price", 8150.0, "in_range"),
        ("price", np.nan, "not_null"),
        ("price_return", -100.0, "in_range"),
        ("fear_index", 0.0, "in_range"),
        ("fx_index", np.inf, "in_range"),
        ("price_volatility_7d", -0.1, "in_range"),
    ]
    valid_cases = [
        ("price", 1000.0, None),
        ("fx_index", 50.0, None),
        ("fear_index", np.nan, None),
        ("peer_price", -37.0, None),
    ]
    prices = made_up.price_days(0, 14, 0)
    for row_id, (name, value, _) in enumerate(invalid_cases + valid_cases):
        prices.loc[row_id, name] = value
    prices.loc[13, "trade_date"] = prices.trade_date[12]
    violations_df = contracts.find_record_violations(
        made_up.table(spark, "price_days", prices),
        contracts.PRICE_CHECKS,
        "row_id",
        "trade_date",
    )
    expected = [
        (row_id, name, check) for row_id, (name, _, check) in enumerate(invalid_cases)
    ]
    assert sorted(violations_df.collect()) == expected + [
        (12, "trade_date", "unique"),
        (13, "trade_date", "unique"),
    ]


def test_invalid_feature_table_raises_with_all_violations(spark):
    df = made_up.table(
        spark,
        "feature_rows",
        made_up.with_duplicate_and_invalid_rows(made_up.feature_rows(1, 14, 0)),
    )
    message = "label binary (1); macd finite (1); next_return not_null (1); rsi_14 not_null (1); trade_date unique (2)"
    with pytest.raises(contracts.ContractError, match=re.escape(message)):
        contracts.raise_on_violations(contracts.find_feature_violations(df), "features")
    with pytest.raises(contracts.ContractError, match="label"):
        contracts.find_feature_violations(df.drop("label"))


def test_uniqueness_assertion_fails_on_duplicate_keys(spark):
    df = make_series_df(spark, price=[1, 2])
    assert (
        contracts.with_uniqueness_assertion(df, SERIES_DATE_KEY, "doubled").count() == 2
    )
    with pytest.raises(PySparkException, match="doubled"):
        contracts.with_uniqueness_assertion(
            df.union(df), SERIES_DATE_KEY, "doubled"
        ).count()
