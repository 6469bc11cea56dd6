"""Technical indicators, the 27 backward-looking features and the next-day label.

All are window expressions partitioned by series, so they need a single shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, ln, row_number, try_divide

from morrowcast.columns import (
    DATE_COL,
    FEATURES,
    TARGET_COLS,
    SERIES_COL,
    SERIES_DATE_KEY,
)
from morrowcast.functions.expressions import to_column_map
from morrowcast.functions.numeric import all_finite
from morrowcast.functions.rolling import (
    ahead,
    series_window,
    cyclical_encoding,
    forward_fill,
    lag_difference,
    log_return,
    rolling,
)
from morrowcast.operators.market import LAGS, with_events
from morrowcast.operators.smoothing import EmaSpec, span_to_alpha, with_emas
from morrowcast.runtime import repartition_for_compute
from morrowcast.sources.tables import require_columns

# Standard indicator parameters. Periods are measured in rows.
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BAND_ROWS, BAND_DEVIATIONS = 20, 2
MOMENTUM_PERIODS = (21, 63)
LEVEL_CHANGE_PERIODS = (1, 5)
RISK_CHANGE_PERIOD = 21
HIGH_SEVERITY_THRESHOLD = 7

# The longest lookback of any feature, excluding exponential moving averages (EMAs).
WARM_UP_ROWS = max(MOMENTUM_PERIODS)

_FORWARD_FILLED_LEVELS = {"fear_index": "fear_chg", "fx_index": "fx_ret"}
_PRICE_EMAS = (
    EmaSpec("mean_gain", "IF(change < 0, 0D, change)", 1 / RSI_PERIOD),
    EmaSpec("mean_loss", "IF(change > 0, 0D, -change)", 1 / RSI_PERIOD),
    EmaSpec("fast_mean", "price", span_to_alpha(MACD_FAST)),
    EmaSpec("slow_mean", "price", span_to_alpha(MACD_SLOW)),
)
_MACD_SIGNAL_EMA = EmaSpec("macd_signal", "macd", span_to_alpha(MACD_SIGNAL))

_SUPPLIED_COLUMNS = (
    "price_volatility_7d",
    "price_volatility_30d",
    "spread",
    *(f"price_lag_{lag}" for lag in LAGS),
)
_LEVEL_COLUMNS = ("price", "risk_index", *_FORWARD_FILLED_LEVELS)

# Columns a streaming query reads from each new price row, and columns it keeps in state for earlier rows.
INPUT_COLUMNS = (*_LEVEL_COLUMNS, *_SUPPLIED_COLUMNS)
STATE_COLUMNS = (
    *_LEVEL_COLUMNS,
    "row_no",
    *(ema.name for ema in (*_PRICE_EMAS, _MACD_SIGNAL_EMA)),
)


def with_indicators(
    history: DataFrame, carried: bool = False, **extra_columns: Column
) -> DataFrame:
    """Add RSI, price-normalized MACD and Bollinger Band indicators; each is null during its warm-up period.

    Set ``carried`` if the rows already have row numbers and EMAs from :func:`advance_state`. Window expressions in
    ``extra_columns`` are evaluated in the same initial pass over each series.
    """

    def ensure_emas(df: DataFrame, emas: Sequence[EmaSpec]) -> DataFrame:
        return df if carried else with_emas(df, emas, [SERIES_COL], "row_no")

    base_df = history.withColumns(
        {
            "row_no": col("row_no") if carried else row_number().over(series_window()),
            "change": lag_difference("price", 1),
            "band_mean": rolling("avg", "price", BAND_ROWS),
            "band_reach": rolling("stddev_samp", "price", BAND_ROWS) * BAND_DEVIATIONS,
            **extra_columns,
        }
    )
    indicators_df = ensure_emas(base_df, _PRICE_EMAS).withColumns(
        to_column_map(
            rsi_14=f"IF(row_no > {RSI_PERIOD}, try_divide(100 * mean_gain, mean_gain + mean_loss), NULL)",
            macd=f"IF(row_no >= {MACD_SLOW}, try_divide(fast_mean - slow_mean, price), NULL)",
            bb_pct_b="try_divide(price - band_mean + band_reach, 2 * band_reach)",
            bb_width="try_divide(2 * band_reach, band_mean)",
        )
    )
    histogram_expr = (
        f"IF(row_no >= {MACD_SLOW + MACD_SIGNAL - 1}, macd - macd_signal, NULL)"
    )
    return ensure_emas(indicators_df, [_MACD_SIGNAL_EMA]).withColumn(
        "macd_hist", expr(histogram_expr)
    )


def with_features(df: DataFrame, carried: bool = False) -> DataFrame:
    """Add the 27 features to a price history that includes each day's ``event_severity``.

    Price levels are only used in ratios, so a model stays valid outside the price range it was trained on.
    """
    window_cols = {
        f"mom_{period}": log_return("price", period) for period in MOMENTUM_PERIODS
    }
    window_cols["risk_change"] = lag_difference("risk_index", RISK_CHANGE_PERIOD)
    for level, prefix in _FORWARD_FILLED_LEVELS.items():
        window_cols[level] = forward_fill(level)
        for period in LEVEL_CHANGE_PERIODS:
            window_cols[f"{prefix}_{period}"] = ln(
                try_divide(window_cols[level], forward_fill(level, period))
            )
    row_level_cols = to_column_map(
        **{f"lag_ret_{lag}": f"ln(try_divide(price, price_lag_{lag}))" for lag in LAGS},
        event_flag_binary="double(event_severity > 0)",
        high_severity_flag=f"double(event_severity >= {HIGH_SEVERITY_THRESHOLD})",
        vol_ratio="try_divide(price_volatility_7d, price_volatility_30d + 1e-10)",
    )
    calendar_cols = cyclical_encoding(
        "dow", f"weekday({DATE_COL})", 5
    ) | cyclical_encoding("month", f"month({DATE_COL}) - 1", 12)
    return with_indicators(df, carried, **window_cols).withColumns(
        row_level_cols | calendar_cols
    )


def advance_state(pdf: pd.DataFrame, n_processed: int) -> pd.DataFrame:
    """Compute the state columns for new rows of a series, resuming from its first ``n_processed`` rows.

    The row number, forward-filled levels and EMAs depend on the full history. A streaming query that keeps them in
    state needs only the last ``WARM_UP_ROWS`` rows to continue with exact results.
    """
    state = {
        "row_no": (pdf.row_no.iloc[0] if n_processed else 1.0) + np.arange(len(pdf))
    }

    def update_ema(ema: EmaSpec, source: pd.Series) -> pd.Series:
        values = np.where(np.arange(len(pdf)) < n_processed, np.nan, source)
        if n_processed:
            values[n_processed - 1] = pdf[ema.name].iloc[n_processed - 1]
        state[ema.name] = (
            pd.Series(values, pdf.index).ewm(alpha=ema.alpha, adjust=False).mean()
        )
        return state[ema.name]

    change = pdf.price.diff()
    sources = (np.maximum(change, 0), np.maximum(-change, 0), pdf.price, pdf.price)
    _, _, fast_ema, slow_ema = map(update_ema, _PRICE_EMAS, sources)
    update_ema(
        _MACD_SIGNAL_EMA,
        ((fast_ema - slow_ema) / pdf.price).where(state["row_no"] >= MACD_SLOW),
    )
    return pdf.assign(
        **state, **{level: pdf[level].ffill() for level in _FORWARD_FILLED_LEVELS}
    )


def with_outcomes(history: DataFrame) -> DataFrame:
    """Add ``next_return`` as a fraction and ``label``, which is 1 if the next day's return is strictly positive.

    Rows whose next return is unknown are dropped rather than labelled 0.
    """
    targets = {
        "next_return": try_divide(ahead("price"), col("price")) - 1,
        "label": (ahead("price_return") > 0).cast("double"),
    }
    return history.withColumns(targets).dropna(subset="label")


def unlabelled_features(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows whose features are all finite. No label is required, so the latest day is included."""
    features_df = with_features(
        repartition_for_compute(with_events(history, events), SERIES_COL)
    )
    return features_df.select(*SERIES_DATE_KEY, *FEATURES).where(all_finite(*FEATURES))


def build_dataset(history: DataFrame, events: DataFrame) -> DataFrame:
    """Build the training dataset: label, next return and features for each day that has all of them."""
    features_df = with_features(
        with_outcomes(repartition_for_compute(with_events(history, events), SERIES_COL))
    )
    return features_df.select(*SERIES_DATE_KEY, *TARGET_COLS, *FEATURES).where(
        all_finite(*FEATURES)
    )


def get_feature_columns(features_df: DataFrame) -> tuple[str, ...]:
    """Return the feature column names of a feature table: all columns except the keys and targets."""
    non_feature_cols = [*SERIES_DATE_KEY, *TARGET_COLS]
    return tuple(
        name
        for name in require_columns(
            features_df, non_feature_cols, "The feature table"
        ).columns
        if name not in non_feature_cols
    )


def get_complete_rows(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows whose features are all finite, deduplicated by series and date."""
    return features_df.where(all_finite(*features)).dropDuplicates(SERIES_DATE_KEY)


def get_training_rows(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the deduplicated rows that have a valid label, a finite next return and finite features."""
    return get_complete_rows(
        features_df.where("label IN (0, 1)"), ["next_return", *features]
    )
