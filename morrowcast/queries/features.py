"""Feature engineering queries that derive indicators and training data from price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.numeric import all_finite
from morrowcast.operators import market
from morrowcast.operators.contracts import with_uniqueness_assertion
from morrowcast.operators.features import MACD_SLOW, with_indicators
from morrowcast.operators.smoothing import EmaSpec, span_to_alpha, with_distributed_ema
from morrowcast.plans import dataset
from morrowcast.runtime import repartition_for_compute
from morrowcast.settings import DEFAULT_SETTINGS
from morrowcast.sources.tables import read_table
from morrowcast.sources.workspace import Workspace


def _read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.build_own_price_history(read_table(spark, data_dir, "price_days"))


def featurize_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training set: next-day label, next return and 27 point-in-time features per series and day."""
    workspace = Workspace.scratch(spark, data_dir)
    return dataset.featurize(
        workspace, workspace.source("price_days"), workspace.source("event_timeline")
    )


def out_of_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full training set, then read back the out-of-sample rows using partition pruning by year."""
    workspace = Workspace.scratch(spark, data_dir)
    dataset.featurize(
        workspace, workspace.source("price_days"), workspace.source("event_timeline")
    )
    return dataset.read_features(
        workspace, since=DEFAULT_SETTINGS.validation.test_start
    )


def join_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trading day to its world event or neutral defaults, keeping the supplier's own event columns."""
    joined_df = market.with_events(
        _read_price_history(spark, data_dir),
        read_table(spark, data_dir, "event_timeline"),
    )
    supplier_cols = [f"supplier_{name}" for name in market.NO_EVENT_DEFAULTS]
    # A left join never drops rows, so if the keys are still unique the row count is also unchanged.
    return with_uniqueness_assertion(
        joined_df.select(
            *SERIES_DATE_KEY, "price", *market.NO_EVENT_DEFAULTS, *supplier_cols
        ),
        SERIES_DATE_KEY,
        "Events changed the number of days",
    )


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, MACD and Bollinger Band indicators per series and day. Values are null during warm-up."""
    indicators_df = with_indicators(
        repartition_for_compute(_read_price_history(spark, data_dir), SERIES_COL)
    )
    return indicators_df.select(
        *SERIES_DATE_KEY, "rsi_14", "macd", "macd_hist", "bb_pct_b", "bb_width"
    )


def quote_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average (span 26) over each symbol's full quote history, regardless of length."""
    quotes_df = (
        read_table(spark, data_dir, "feed_quotes")
        .dropna(subset="symbol")
        .filter(all_finite("quote_value"))
    )
    quotes_df = quotes_df.select(
        "quote_id", "symbol", "received_at", "quote_value"
    ).distinct()
    ema_spec = EmaSpec("ewma", "quote_value", span_to_alpha(MACD_SLOW))
    smoothed_df = with_distributed_ema(
        quotes_df, ema_spec, ["symbol"], ["received_at", "quote_id"]
    )
    return smoothed_df.selectExpr(
        "quote_id", "symbol", "seq_no", f"IF(seq_no >= {MACD_SLOW}, ewma, NULL) AS ewma"
    )


def trailing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five calendar years of each series, bucketed into trailing one-, three- and five-year periods."""
    return market.filter_trailing_years(_read_price_history(spark, data_dir)).select(
        *SERIES_DATE_KEY, "within_years", "price", "peer_price"
    )
